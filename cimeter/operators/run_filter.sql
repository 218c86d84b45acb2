WITH x AS (SELECT p.page_id, CAST(unnest(range(1, len(p.workflow_runs) + 1)) AS INTEGER) AS position, p.repo, unnest(p.workflow_runs) AS r, p.request_status, p.since, p.until, p.page, p.fetched_at FROM run_pages p)
SELECT page_id, position, repo, r.id AS run_id, r.run_number AS run_number, r.name AS workflow_name, string_split(r.path, '/')[-1] AS workflow_file, r.event AS event, r.head_branch AS branch, r.run_started_at AS run_started_at, r.created_at AS created_at, r.status AS status, r.conclusion AS conclusion FROM x WHERE (CASE WHEN regexp_full_match(since, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(since, 1, 4) <> '0000' THEN try_cast(regexp_replace(since, 'Z$', '') AS TIMESTAMP) END) <= (CASE WHEN regexp_full_match(r.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(r.created_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(r.created_at, 'Z$', '') AS TIMESTAMP) END) AND (CASE WHEN regexp_full_match(r.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(r.created_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(r.created_at, 'Z$', '') AS TIMESTAMP) END) < (CASE WHEN regexp_full_match(until, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(until, 1, 4) <> '0000' THEN try_cast(regexp_replace(until, 'Z$', '') AS TIMESTAMP) END) AND coalesce(CASE WHEN request_status = 'completed' THEN r.status = 'completed' WHEN request_status IN ('success', 'failure') THEN r.conclusion = request_status ELSE false END, false)
