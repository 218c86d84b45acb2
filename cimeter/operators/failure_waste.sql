-- needs: jobs
WITH s AS (
  SELECT repo,
         count(*) FILTER (WHERE conclusion IN ('failure', 'cancelled', 'timed_out')) AS wasted_runs,
         CAST(coalesce(sum(billed_min) FILTER (WHERE conclusion IN ('failure', 'cancelled', 'timed_out')), 0) AS BIGINT) AS wasted_billed_min,
         coalesce(sum(billed_min * (CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Linux' THEN 0.006 WHEN os_category = 'Windows' THEN 0.010 WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END)) FILTER (WHERE conclusion IN ('failure', 'cancelled', 'timed_out')), 0) AS w,
         sum(billed_min * (CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Linux' THEN 0.006 WHEN os_category = 'Windows' THEN 0.010 WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END)) AS t
  FROM jobs GROUP BY repo
)
SELECT repo, wasted_runs, wasted_billed_min,
       CAST(round(w, 2) AS DECIMAL(38,2)) AS wasted_cost, CAST(round(t, 2) AS DECIMAL(38,2)) AS total_cost,
       CASE WHEN t <> 0 THEN CAST(round(CAST(CAST(w AS DOUBLE) / CAST(t AS DOUBLE) AS DECIMAL(38,12)), 4) AS DOUBLE) END AS wasted_share
FROM s
