-- needs: jobs
WITH m AS (
  SELECT repo, workflow_file, job_name, date_trunc('month', run_started_at) AS month, CAST(count(*) AS DOUBLE) AS n, CAST(sum(billed_min) AS DOUBLE) AS b,
         CAST(sum(billed_min * CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Windows' THEN 0.010
                                    WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END) AS DOUBLE) AS c
  FROM jobs WHERE run_started_at IS NOT NULL GROUP BY ALL
), months AS (
  SELECT DISTINCT a.repo, a.month FROM m AS a JOIN m AS o ON a.repo = o.repo AND o.month + INTERVAL 1 MONTH = a.month
), p AS (
  SELECT k.repo, k.month, x.n AS n1, x.b AS b1, x.c AS c1, o.n AS n0, o.b AS b0, o.c AS c0
  FROM (SELECT DISTINCT months.repo, months.month, workflow_file, job_name FROM months JOIN m ON m.repo = months.repo
        AND m.month IN (months.month, months.month - INTERVAL 1 MONTH)) AS k
  LEFT JOIN m AS x ON x.repo = k.repo AND x.month = k.month AND x.workflow_file IS NOT DISTINCT FROM k.workflow_file AND x.job_name IS NOT DISTINCT FROM k.job_name
  LEFT JOIN m AS o ON o.repo = k.repo AND o.month = k.month - INTERVAL 1 MONTH AND o.workflow_file IS NOT DISTINCT FROM k.workflow_file AND o.job_name IS NOT DISTINCT FROM k.job_name
)
SELECT repo, strftime(month, '%Y-%m') AS month, round(sum(coalesce(c1, 0) - coalesce(c0, 0)), 6) AS change,
       round(sum(CASE WHEN n0 IS NULL THEN c1 ELSE 0 END), 6) AS new_jobs, round(sum(CASE WHEN n1 IS NULL THEN -c0 ELSE 0 END), 6) AS dropped_jobs,
       round(coalesce(sum((n1 - n0) * c0 / n0), 0), 6) AS more_runs, round(coalesce(sum((b1 - b0 * n1 / n0) * c0 / b0), 0), 6) AS longer_jobs,
       round(coalesce(sum(c1 - b1 * c0 / b0), 0), 6) AS dearer_runners
FROM p GROUP BY repo, month
