-- needs: jobs
SELECT CAST(job_started_at AS DATE) AS day, os_category, count(*) AS job_runs,
       CAST(sum(billed_min) AS BIGINT) AS billed_min, CAST(sum(duration_sec) AS BIGINT) AS duration_sec
FROM jobs WHERE job_started_at IS NOT NULL
GROUP BY day, os_category
