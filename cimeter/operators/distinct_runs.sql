WITH x AS (SELECT p.page_id, CAST(unnest(range(1, len(p.workflow_runs) + 1)) AS INTEGER) AS position, p.repo, unnest(p.workflow_runs) AS r, p.request_status, p.since, p.until, p.page, p.fetched_at FROM run_pages p), f AS (SELECT page_id, position, repo, r.id AS run_id, r.run_number AS run_number, r.name AS workflow_name, string_split(r.path, '/')[-1] AS workflow_file, r.event AS event, r.head_branch AS branch, r.run_started_at AS run_started_at, r.created_at AS created_at, r.status AS status, r.conclusion AS conclusion, page, fetched_at FROM x),
r AS (SELECT *, row_number() OVER (PARTITION BY repo, run_id ORDER BY fetched_at, page, page_id, position) AS rn FROM f)
SELECT repo, run_id, run_number, workflow_name, workflow_file, event, branch, run_started_at, created_at, status, conclusion
FROM r WHERE rn = 1
