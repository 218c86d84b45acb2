-- needs: jobs
WITH m AS (
  SELECT repo, strftime(run_started_at, '%Y-%m') AS month, sum(billed_min * (CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Linux' THEN 0.006 WHEN os_category = 'Windows' THEN 0.010 WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END)) AS cost
  FROM jobs WHERE run_started_at IS NOT NULL GROUP BY repo, month
)
SELECT repo, month, CAST(round(cost, 2) AS DECIMAL(38,2)) AS month_cost,
       CAST(round(sum(cost) OVER (PARTITION BY repo ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS cumulative_cost
FROM m
