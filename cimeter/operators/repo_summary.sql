-- needs: jobs
SELECT repo, count(DISTINCT job_name) AS unique_jobs, count(*) AS job_runs,
       CAST(round(CAST(sum(duration_sec) / 3600.0 AS DECIMAL(38,10)), 1) AS DOUBLE) AS hours,
       CAST(sum(billed_min) AS BIGINT) AS billed_min,
       CAST(round(sum(billed_min) * 0.006, 2) AS DECIMAL(38,2)) AS est_cost_usd
FROM jobs WHERE os_category = 'Linux'
GROUP BY repo
ORDER BY billed_min DESC, repo
