-- needs: jobs
SELECT repo, os_category, is_slim, count(*) AS jobs,
       CAST(median(date_diff('second', run_started_at, job_started_at)) AS DOUBLE) AS median_delay_sec,
       CAST(max(date_diff('second', run_started_at, job_started_at)) AS BIGINT) AS max_delay_sec
FROM jobs WHERE run_started_at IS NOT NULL AND job_started_at IS NOT NULL
GROUP BY repo, os_category, is_slim
