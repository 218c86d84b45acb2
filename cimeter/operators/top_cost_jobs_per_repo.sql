-- needs: jobs
WITH g AS (
  SELECT repo, workflow_file, job_name, count(*) AS job_runs, CAST(sum(billed_min) AS BIGINT) AS billed_min,
         CAST(sum(billed_min * (CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Linux' THEN 0.006 WHEN os_category = 'Windows' THEN 0.010 WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END)) AS DECIMAL(38,6)) AS cost
  FROM jobs GROUP BY repo, workflow_file, job_name
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY repo ORDER BY cost DESC, billed_min DESC,
                 workflow_file ASC NULLS LAST, job_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM g
)
SELECT repo, rank, workflow_file, job_name, job_runs, billed_min, cost FROM r WHERE rank <= 5
