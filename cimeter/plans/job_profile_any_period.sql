-- needs: jobs
WITH j AS (
  SELECT *, strftime(run_started_at, '%Y-%m') AS month FROM jobs WHERE run_started_at IS NOT NULL
), p AS (
  SELECT a.month AS first_month, b.month AS last_month FROM (SELECT DISTINCT month FROM j) AS a, (SELECT DISTINCT month FROM j) AS b WHERE a.month <= b.month
)
SELECT first_month, last_month, repo, workflow_file, job_name, runner_label, count(*) AS job_runs, CAST(sum(billed_min) AS BIGINT) AS billed_min,
       CAST(median(duration_sec) AS DOUBLE) AS median_sec, max(duration_sec) AS max_sec
FROM j JOIN p ON month BETWEEN first_month AND last_month GROUP BY ALL
