-- needs: jobs
WITH m AS (
  SELECT repo, strftime(run_started_at, '%Y-%m') AS month,
         CAST(round(sum(billed_min * (CASE WHEN os_category = 'Linux' AND is_slim THEN 0.002 WHEN os_category = 'Linux' THEN 0.006 WHEN os_category = 'Windows' THEN 0.010 WHEN os_category = 'macOS' THEN 0.062 ELSE 0.006 END)), 2) AS DECIMAL(38,2)) AS cost
  FROM jobs WHERE run_started_at IS NOT NULL GROUP BY repo, month
)
SELECT a.repo, a.month, a.cost, b.cost AS prev_cost,
       CASE WHEN b.cost IS NOT NULL AND b.cost <> 0
            THEN CAST(round(CAST(CAST((a.cost - b.cost) * 100 AS DOUBLE) * 100.0 / CAST(b.cost * 100 AS DOUBLE) AS DECIMAL(38,10)), 1) AS DOUBLE) END AS change_pct
FROM m a LEFT JOIN m b
  ON a.repo = b.repo AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
