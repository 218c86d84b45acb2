SELECT * FROM snapshot_jobs WHERE repo LIKE 'quillmark/%'
