-- needs: jobs
SELECT runner_label, os_category, is_slim, count(*) AS job_runs,
       CAST(sum(billed_min) AS BIGINT) AS billed_min,
       CAST(round(CAST(avg(duration_sec) AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_sec,
       CAST(median(duration_sec) AS DOUBLE) AS median_sec
FROM jobs
GROUP BY runner_label, os_category, is_slim
ORDER BY billed_min DESC, runner_label, os_category, is_slim
