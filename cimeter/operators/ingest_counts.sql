WITH x AS (SELECT p.page_id, CAST(unnest(range(1, len(p.workflow_runs) + 1)) AS INTEGER) AS position, p.repo, unnest(p.workflow_runs) AS r, p.request_status, p.since, p.until, p.page, p.fetched_at FROM run_pages p),
f AS (SELECT page_id, position, repo, r.id AS run_id, r.run_number AS run_number, r.name AS workflow_name, string_split(r.path, '/')[-1] AS workflow_file, r.event AS event, r.head_branch AS branch, r.run_started_at AS run_started_at, r.created_at AS created_at, r.status AS status, r.conclusion AS conclusion, page, fetched_at,
             CASE WHEN CAST(CASE WHEN regexp_full_match(since, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(since, 1, 4) <> '0000' THEN try_cast(regexp_replace(since, 'Z$', '') AS TIMESTAMP) END AS DATE) = CAST(CASE WHEN regexp_full_match(until, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(until, 1, 4) <> '0000' THEN try_cast(regexp_replace(until, 'Z$', '') AS TIMESTAMP) END AS DATE) - 1 THEN strftime(CASE WHEN regexp_full_match(since, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(since, 1, 4) <> '0000' THEN try_cast(regexp_replace(since, 'Z$', '') AS TIMESTAMP) END, '%Y-%m-%d')
                  ELSE strftime(CASE WHEN regexp_full_match(since, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(since, 1, 4) <> '0000' THEN try_cast(regexp_replace(since, 'Z$', '') AS TIMESTAMP) END, '%Y-%m-%d') || '_' || strftime(CAST(CASE WHEN regexp_full_match(until, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(until, 1, 4) <> '0000' THEN try_cast(regexp_replace(until, 'Z$', '') AS TIMESTAMP) END AS DATE) - 1, '%Y-%m-%d') END AS snapshot
      FROM x WHERE (CASE WHEN regexp_full_match(since, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(since, 1, 4) <> '0000' THEN try_cast(regexp_replace(since, 'Z$', '') AS TIMESTAMP) END) <= (CASE WHEN regexp_full_match(r.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(r.created_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(r.created_at, 'Z$', '') AS TIMESTAMP) END) AND (CASE WHEN regexp_full_match(r.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(r.created_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(r.created_at, 'Z$', '') AS TIMESTAMP) END) < (CASE WHEN regexp_full_match(until, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(until, 1, 4) <> '0000' THEN try_cast(regexp_replace(until, 'Z$', '') AS TIMESTAMP) END) AND coalesce(CASE WHEN request_status = 'completed' THEN r.status = 'completed' WHEN request_status IN ('success', 'failure') THEN r.conclusion = request_status ELSE false END, false)),
runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, run_id ORDER BY fetched_at, page, page_id, position) AS rn FROM f) WHERE rn = 1),
y AS (SELECT p.page_id, CAST(unnest(range(1, len(p.jobs) + 1)) AS INTEGER) AS position, p.repo, p.run_id, unnest(p.jobs) AS j, p.page, p.fetched_at FROM job_pages p), g AS (SELECT page_id, position, repo, run_id, j.id AS job_id, j.name AS job_name, CASE WHEN len(j.labels) > 0 THEN array_to_string(j.labels, ';') END AS runner_label, coalesce(list_filter(j.labels, lambda x: regexp_matches(x, '(?i)ubuntu|windows|macos|linux'))[1], 'unknown') AS runner_os, nullif(j.runner_group_name, '') AS runner_group, j.status AS status, j.conclusion AS conclusion, j.started_at AS job_started_at, j.completed_at AS job_completed_at, CAST(coalesce(date_diff('second', CASE WHEN regexp_full_match(j.started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(j.started_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(j.started_at, 'Z$', '') AS TIMESTAMP) END, CASE WHEN regexp_full_match(j.completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(j.completed_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(j.completed_at, 'Z$', '') AS TIMESTAMP) END), 0) AS INTEGER) AS duration_sec, page, fetched_at FROM y),
jobs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, page, position, page_id) AS rn FROM g) WHERE rn = 1),
ingest AS (
SELECT r.snapshot, r.repo, r.workflow_name, r.workflow_file, r.run_id, r.run_number, r.event, r.branch, r.run_started_at,
       j.job_id, j.job_name, j.runner_label, j.runner_os, j.runner_group, j.status, j.conclusion,
       j.job_started_at, j.job_completed_at, j.duration_sec
FROM jobs j JOIN runs r ON j.repo = r.repo AND j.run_id = r.run_id),
kept AS (SELECT repo, count(DISTINCT r.id) AS runs FROM x WHERE (CASE WHEN regexp_full_match(since, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(since, 1, 4) <> '0000' THEN try_cast(regexp_replace(since, 'Z$', '') AS TIMESTAMP) END) <= (CASE WHEN regexp_full_match(r.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(r.created_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(r.created_at, 'Z$', '') AS TIMESTAMP) END) AND (CASE WHEN regexp_full_match(r.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(r.created_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(r.created_at, 'Z$', '') AS TIMESTAMP) END) < (CASE WHEN regexp_full_match(until, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(until, 1, 4) <> '0000' THEN try_cast(regexp_replace(until, 'Z$', '') AS TIMESTAMP) END) AND coalesce(CASE WHEN request_status = 'completed' THEN r.status = 'completed' WHEN request_status IN ('success', 'failure') THEN r.conclusion = request_status ELSE false END, false) GROUP BY repo),
man AS (SELECT DISTINCT regexp_replace(split_part(line, '#', 1), '\s', '', 'g') AS repo FROM repo_manifest),
repos AS (SELECT repo FROM man WHERE repo <> '' UNION SELECT repo FROM run_pages),
per AS (
  SELECT repos.repo, CAST(coalesce(kept.runs, 0) AS BIGINT) AS runs,
         CAST(coalesce((SELECT count(*) FROM ingest i WHERE i.repo = repos.repo), 0) AS BIGINT) AS jobs
  FROM repos LEFT JOIN kept ON kept.repo = repos.repo
)
SELECT repo, runs, jobs, runs = 0 AS no_runs FROM per
UNION ALL
SELECT NULL, CAST(sum(runs) AS BIGINT), CAST(sum(jobs) AS BIGINT), NULL FROM per
