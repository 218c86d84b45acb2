-- needs: jobs
WITH r AS (
  SELECT * FROM jobs WHERE os_category = 'Linux' AND conclusion = 'success' AND job_started_at IS NOT NULL
), f AS (
  SELECT repo, workflow_file, job_name, min(job_started_at) FILTER (WHERE is_slim) AS first_slim_at
  FROM r GROUP BY repo, workflow_file, job_name
  HAVING count(*) FILTER (WHERE is_slim) > 0 AND count(*) FILTER (WHERE NOT is_slim) > 0
), s AS (
  SELECT f.repo, f.workflow_file, f.job_name, f.first_slim_at,
         count(*) FILTER (WHERE NOT r.is_slim AND r.job_started_at < f.first_slim_at) AS std_runs_before,
         CAST(median(r.duration_sec) FILTER (WHERE NOT r.is_slim AND r.job_started_at < f.first_slim_at) AS DOUBLE) AS std_median_before,
         count(*) FILTER (WHERE r.is_slim) AS slim_runs,
         CAST(median(r.duration_sec) FILTER (WHERE r.is_slim) AS DOUBLE) AS slim_median,
         count(*) FILTER (WHERE NOT r.is_slim AND r.job_started_at >= f.first_slim_at) AS std_runs_after
  FROM r JOIN f ON r.repo IS NOT DISTINCT FROM f.repo AND r.workflow_file IS NOT DISTINCT FROM f.workflow_file
               AND r.job_name IS NOT DISTINCT FROM f.job_name
  GROUP BY f.repo, f.workflow_file, f.job_name, f.first_slim_at
)
SELECT *, CASE WHEN std_median_before IS NOT NULL AND std_median_before <> 0
               THEN CAST(round(CAST((slim_median - std_median_before) * 100.0 / std_median_before AS DECIMAL(38,10)), 1) AS DOUBLE) END AS change_pct
FROM s
