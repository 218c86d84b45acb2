-- needs: jobs
WITH base AS (
  SELECT * FROM jobs WHERE os_category = 'Linux' AND NOT is_slim AND conclusion = 'success'
), kept AS (
  SELECT repo, workflow_file, job_name, runner_label FROM base
  GROUP BY repo, workflow_file, job_name, runner_label
  HAVING count(*) >= 3 AND median(duration_sec) <= 60
), m AS (
  SELECT b.repo, strftime(b.run_started_at, '%Y-%m') AS month, sum(b.billed_min) AS billed_min
  FROM base b JOIN kept k
    ON b.repo IS NOT DISTINCT FROM k.repo AND b.workflow_file IS NOT DISTINCT FROM k.workflow_file
   AND b.job_name IS NOT DISTINCT FROM k.job_name AND b.runner_label IS NOT DISTINCT FROM k.runner_label
  WHERE b.run_started_at IS NOT NULL
  GROUP BY b.repo, month
)
SELECT repo, month, CAST(billed_min AS BIGINT) AS billed_min,
       CAST(round(billed_min * 0.006, 2) AS DECIMAL(38,2)) AS current_cost,
       CAST(round(billed_min * 0.002, 2) AS DECIMAL(38,2)) AS slim_cost,
       CAST(round(billed_min * 0.004, 2) AS DECIMAL(38,2)) AS savings
FROM m
