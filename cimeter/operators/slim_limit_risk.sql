-- needs: jobs
SELECT repo, workflow_file, job_name, count(*) AS slim_runs,
       count(*) FILTER (WHERE duration_sec > 900) AS over_limit_runs, max(duration_sec) AS max_sec,
       CAST(round(CAST(count(*) FILTER (WHERE duration_sec > 900) / count(*) AS DECIMAL(38,12)), 4) AS DOUBLE) AS over_share
FROM jobs WHERE os_category = 'Linux' AND is_slim
GROUP BY repo, workflow_file, job_name
HAVING count(*) FILTER (WHERE duration_sec > 900) > 0
