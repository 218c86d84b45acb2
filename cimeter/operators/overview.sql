-- needs: jobs
SELECT count(DISTINCT repo) AS repos, count(DISTINCT workflow_name) AS workflows,
       count(DISTINCT job_name) AS unique_jobs, count(*) AS total_job_runs,
       CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec,
       CAST(round(CAST(sum(duration_sec) / 3600.0 AS DECIMAL(38,10)), 1) AS DOUBLE) AS total_hours,
       CAST(sum(billed_min) AS BIGINT) AS total_billed_min
FROM jobs
