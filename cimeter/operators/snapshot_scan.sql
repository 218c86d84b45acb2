SELECT * FROM snapshot_jobs
