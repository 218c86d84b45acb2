WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY job_id
    ORDER BY (CASE WHEN regexp_full_match(job_completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(job_completed_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(job_completed_at, 'Z$', '') AS TIMESTAMP) END) DESC NULLS LAST, snapshot DESC NULLS LAST, job_completed_at DESC NULLS LAST,
             repo DESC NULLS LAST, workflow_name DESC NULLS LAST, workflow_file DESC NULLS LAST,
             run_id DESC NULLS LAST, run_number DESC NULLS LAST, event DESC NULLS LAST,
             branch DESC NULLS LAST, run_started_at DESC NULLS LAST, job_name DESC NULLS LAST,
             runner_label DESC NULLS LAST, runner_os DESC NULLS LAST, runner_group DESC NULLS LAST,
             status DESC NULLS LAST, conclusion DESC NULLS LAST, job_started_at DESC NULLS LAST,
             duration_sec DESC NULLS LAST) AS rn
  FROM snapshot_jobs
)
SELECT snapshot, repo, workflow_name, workflow_file, run_id, run_number, event, branch, run_started_at, job_id,
       job_name, runner_label, runner_os, runner_group, status, conclusion, job_started_at, job_completed_at, duration_sec
FROM r WHERE rn = 1
