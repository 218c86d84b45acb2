SELECT snapshot, repo, workflow_name, workflow_file, run_id, run_number, event, branch,
       CASE WHEN regexp_full_match(run_started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(run_started_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(run_started_at, 'Z$', '') AS TIMESTAMP) END AS run_started_at, job_id, job_name, runner_label, runner_os, runner_group,
       status, conclusion, CASE WHEN regexp_full_match(job_started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(job_started_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(job_started_at, 'Z$', '') AS TIMESTAMP) END AS job_started_at, CASE WHEN regexp_full_match(job_completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(job_completed_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(job_completed_at, 'Z$', '') AS TIMESTAMP) END AS job_completed_at, duration_sec
FROM snapshot_jobs
