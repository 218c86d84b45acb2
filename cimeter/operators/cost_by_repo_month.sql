-- needs: jobs
SELECT repo, strftime(run_started_at, '%Y-%m') AS month, count(*) AS job_runs,
       CAST(sum(billed_min) AS BIGINT) AS billed_min,
       CAST(round(sum(billed_min * (CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Linux' THEN 0.006 WHEN os_category = 'Windows' THEN 0.010 WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END)), 2) AS DECIMAL(38,2)) AS est_cost_usd
FROM jobs WHERE run_started_at IS NOT NULL
GROUP BY repo, month
