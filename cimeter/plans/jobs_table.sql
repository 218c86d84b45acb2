-- The jobs fact table in DuckDB SQL: stored rows with a repo, one row per
-- job_id (latest parsed completion, NULL last, then greatest snapshot label,
-- then the remaining columns, all descending), typed, with billing columns.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(run_started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              AND substr(run_started_at, 1, 4) <> '0000'
         THEN try_cast(regexp_replace(run_started_at, 'Z$', '') AS TIMESTAMP) END AS run_ts,
    CASE WHEN regexp_full_match(job_started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              AND substr(job_started_at, 1, 4) <> '0000'
         THEN try_cast(regexp_replace(job_started_at, 'Z$', '') AS TIMESTAMP) END AS start_ts,
    CASE WHEN regexp_full_match(job_completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              AND substr(job_completed_at, 1, 4) <> '0000'
         THEN try_cast(regexp_replace(job_completed_at, 'Z$', '') AS TIMESTAMP) END AS end_ts
  FROM snapshot_jobs
  WHERE repo IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY job_id
    ORDER BY end_ts DESC NULLS LAST, snapshot DESC NULLS LAST, job_completed_at DESC NULLS LAST,
             repo DESC NULLS LAST, workflow_name DESC NULLS LAST, workflow_file DESC NULLS LAST,
             run_id DESC NULLS LAST, run_number DESC NULLS LAST, event DESC NULLS LAST,
             branch DESC NULLS LAST, run_started_at DESC NULLS LAST, job_name DESC NULLS LAST,
             runner_label DESC NULLS LAST, runner_os DESC NULLS LAST, runner_group DESC NULLS LAST,
             status DESC NULLS LAST, conclusion DESC NULLS LAST, job_started_at DESC NULLS LAST,
             duration_sec DESC NULLS LAST) AS rn
  FROM parsed
)
SELECT repo, workflow_name, workflow_file, run_id, run_number, event, branch,
       run_ts AS run_started_at, job_id, job_name, runner_label, runner_os, runner_group,
       status, conclusion, start_ts AS job_started_at, end_ts AS job_completed_at, duration_sec,
       CAST(greatest(ceil(duration_sec / 60.0), 1) AS INTEGER) AS billed_min,
       CASE WHEN lower(runner_os) LIKE '%ubuntu%' OR lower(runner_os) LIKE '%linux%' THEN 'Linux'
            WHEN lower(runner_os) LIKE '%windows%' THEN 'Windows'
            WHEN lower(runner_os) LIKE '%macos%' THEN 'macOS'
            ELSE 'Other' END AS os_category,
       coalesce(runner_label LIKE '%slim%', false) AS is_slim
FROM ranked
WHERE rn = 1
