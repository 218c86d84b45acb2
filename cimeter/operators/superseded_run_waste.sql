-- needs: jobs
WITH r AS (
  SELECT repo, workflow_file, event, branch, run_id, min(run_started_at) AS start FROM jobs GROUP BY ALL HAVING min(run_started_at) IS NOT NULL
), c AS (
  SELECT r.*, (SELECT min(o.start) FROM r AS o WHERE o.start > r.start AND o.repo IS NOT DISTINCT FROM r.repo
               AND o.workflow_file IS NOT DISTINCT FROM r.workflow_file AND o.event IS NOT DISTINCT FROM r.event
               AND o.branch IS NOT DISTINCT FROM r.branch) AS cut
  FROM r
), j AS (
  SELECT jobs.*, c.cut,
         CASE WHEN job_completed_at > cut AND job_started_at >= cut THEN billed_min
              WHEN job_completed_at > cut AND job_started_at IS NOT NULL
              THEN greatest(0, billed_min - greatest(1, CAST(ceil(date_diff('second', job_started_at, cut) / 60.0) AS INTEGER))) ELSE 0 END AS saved,
         CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Windows' THEN 0.010
              WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END AS rate
  FROM jobs JOIN c ON jobs.repo IS NOT DISTINCT FROM c.repo AND jobs.workflow_file IS NOT DISTINCT FROM c.workflow_file
    AND jobs.event IS NOT DISTINCT FROM c.event AND jobs.branch IS NOT DISTINCT FROM c.branch AND jobs.run_id IS NOT DISTINCT FROM c.run_id
)
SELECT repo, workflow_file, event, count(DISTINCT (branch, run_id)) AS runs,
       count(DISTINCT (branch, run_id)) FILTER (WHERE job_started_at IS NOT NULL AND job_completed_at > cut) AS superseded_runs,
       CAST(sum(billed_min) AS BIGINT) AS billed_min, CAST(sum(saved) AS BIGINT) AS avoidable_min,
       round(sum(saved * rate), 2) AS avoidable_cost
FROM j GROUP BY repo, workflow_file, event
