-- needs: jobs
WITH g AS (
  SELECT count(*) AS run_count, median(duration_sec) AS med, sum(billed_min) AS billed
  FROM jobs WHERE os_category = 'Linux' AND NOT is_slim AND conclusion = 'success'
  GROUP BY repo, workflow_file, job_name, runner_label
  HAVING count(*) >= 3
), t AS (SELECT CAST(x AS INTEGER) AS max_median FROM range(30, 601, 30) r(x))
SELECT t.max_median, count(g.run_count) AS candidates,
       CAST(coalesce(sum(g.run_count), 0) AS BIGINT) AS run_count,
       CAST(coalesce(sum(g.billed), 0) AS BIGINT) AS billed_min,
       CAST(round(coalesce(sum(g.billed), 0) * 0.004, 2) AS DECIMAL(38,2)) AS savings
FROM t LEFT JOIN g ON g.med <= t.max_median
GROUP BY t.max_median
