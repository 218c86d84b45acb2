SELECT DISTINCT regexp_replace(split_part(line, '#', 1), '\s', '', 'g') AS repo
FROM repo_manifest
WHERE regexp_replace(split_part(line, '#', 1), '\s', '', 'g') <> ''
