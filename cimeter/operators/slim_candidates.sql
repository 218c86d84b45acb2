-- needs: jobs
SELECT repo, workflow_file, job_name, runner_label, count(*) AS run_count,
       CAST(round_even(median(duration_sec), 0) AS INTEGER) AS median_sec,
       max(duration_sec) AS max_sec,
       CAST(sum(billed_min) AS BIGINT) AS current_billed_min,
       CAST(round(sum(billed_min) * 0.006, 2) AS DECIMAL(38,2)) AS current_cost,
       CAST(round(sum(billed_min) * 0.002, 2) AS DECIMAL(38,2)) AS slim_cost_same_time
FROM jobs
WHERE os_category = 'Linux' AND NOT is_slim AND conclusion = 'success'
GROUP BY repo, workflow_file, job_name, runner_label
HAVING count(*) >= 3 AND median(duration_sec) <= 60
ORDER BY current_billed_min DESC, repo, workflow_file, job_name, runner_label
