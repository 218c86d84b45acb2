-- needs: jobs
SELECT job_name, runner_label, count(*) AS runs, CAST(median(duration_sec) AS DOUBLE) AS median_sec
FROM jobs
WHERE workflow_file = 'ci.yml'
GROUP BY job_name, runner_label
ORDER BY runs DESC, job_name, runner_label
