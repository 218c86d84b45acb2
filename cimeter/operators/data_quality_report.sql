WITH d AS (
  SELECT snapshot, count(*) AS rows, count(*) - count(DISTINCT (snapshot, repo, workflow_name, workflow_file, run_id,
         run_number, event, branch, run_started_at, job_id, job_name, runner_label, runner_os, runner_group, status,
         conclusion, job_started_at, job_completed_at, duration_sec)) AS repeated_rows,
         count(*) FILTER (WHERE job_id IS NULL) AS null_job_id,
         count(*) FILTER (WHERE run_started_at IS NULL) AS missing_run_start,
         count(*) FILTER (WHERE run_started_at IS NOT NULL AND (CASE WHEN regexp_full_match(run_started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(run_started_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(run_started_at, 'Z$', '') AS TIMESTAMP) END) IS NULL) AS bad_run_start,
         count(*) FILTER (WHERE duration_sec < 0) AS negative_duration,
         count(*) FILTER (WHERE status IS DISTINCT FROM 'completed') AS in_progress,
         count(*) FILTER (WHERE runner_label IS NULL) AS null_label
  FROM snapshot_jobs GROUP BY snapshot
)
SELECT * FROM d
