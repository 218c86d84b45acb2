WITH x AS (SELECT p.page_id, CAST(unnest(range(1, len(p.jobs) + 1)) AS INTEGER) AS position, p.repo, p.run_id, unnest(p.jobs) AS j, p.page, p.fetched_at FROM job_pages p)
SELECT page_id, position, repo, run_id, j.id AS job_id, j.name AS job_name, CASE WHEN len(j.labels) > 0 THEN array_to_string(j.labels, ';') END AS runner_label, coalesce(list_filter(j.labels, lambda x: regexp_matches(x, '(?i)ubuntu|windows|macos|linux'))[1], 'unknown') AS runner_os, nullif(j.runner_group_name, '') AS runner_group, j.status AS status, j.conclusion AS conclusion, j.started_at AS job_started_at, j.completed_at AS job_completed_at, CAST(coalesce(date_diff('second', CASE WHEN regexp_full_match(j.started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(j.started_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(j.started_at, 'Z$', '') AS TIMESTAMP) END, CASE WHEN regexp_full_match(j.completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(j.completed_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(j.completed_at, 'Z$', '') AS TIMESTAMP) END), 0) AS INTEGER) AS duration_sec FROM x
