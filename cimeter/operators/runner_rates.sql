-- needs: jobs
SELECT job_id, os_category, is_slim,
       CASE WHEN os_category = 'Linux' AND is_slim THEN 'slim' ELSE 'standard' END AS runner_type,
       CAST(CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Linux' THEN 0.006
                 WHEN os_category = 'Windows' THEN 0.010 WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END AS DECIMAL(10,6)) AS cost_per_min,
       CAST(billed_min * CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Linux' THEN 0.006
                 WHEN os_category = 'Windows' THEN 0.010 WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END AS DECIMAL(20,6)) AS job_cost
FROM jobs
