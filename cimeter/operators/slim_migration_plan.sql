-- needs: jobs
WITH l AS (
  SELECT * FROM jobs WHERE os_category = 'Linux' AND conclusion = 'success'
), g AS (
  SELECT repo, workflow_file, job_name, median(duration_sec) FILTER (WHERE is_slim) AS s, median(duration_sec) FILTER (WHERE NOT is_slim) AS t
  FROM l GROUP BY ALL
), f AS (
  SELECT coalesce(CAST(round(CAST(median(s / t) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), 1.00) AS slowdown FROM g WHERE s IS NOT NULL AND t > 0
), p AS (
  SELECT repo, workflow_file, job_name, count(*) AS runs, any_value(slowdown) AS slowdown, max(duration_sec * slowdown) AS longest,
         CAST(sum(billed_min) AS BIGINT) AS b,
         CAST(sum(greatest(1, (CAST(duration_sec * slowdown * 100 AS BIGINT) + 5999) // 6000)) AS BIGINT) AS sb
  FROM l, f GROUP BY repo, workflow_file, job_name HAVING count(*) >= 3 AND NOT bool_or(is_slim)
)
SELECT repo, workflow_file, job_name, runs, CAST(slowdown AS DOUBLE) AS slowdown, CAST(longest AS DOUBLE) AS max_slim_sec,
       longest <= 900 AS fits, b AS current_billed_min, sb AS slim_billed_min, round(b * 0.006, 2) AS current_cost,
       round(sb * 0.002, 2) AS slim_cost, round(b * 0.006 - sb * 0.002, 2) AS savings,
       longest <= 900 AND b * 0.006 > sb * 0.002 AS move
FROM p
