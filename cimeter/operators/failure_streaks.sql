-- needs: jobs
WITH o AS (
  SELECT repo, workflow_file, job_name, job_started_at, coalesce(conclusion = 'failure', false) AS fail,
         row_number() OVER w AS rn,
         sum(CASE WHEN coalesce(conclusion = 'failure', false) THEN 0 ELSE 1 END) OVER w AS ok_before
  FROM jobs WHERE job_started_at IS NOT NULL
  WINDOW w AS (PARTITION BY repo, workflow_file, job_name ORDER BY job_started_at, job_id NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
  SELECT repo, workflow_file, job_name, count(*) AS runs, max(ok_before) AS ok_total
  FROM o GROUP BY repo, workflow_file, job_name
), st AS (
  SELECT repo, workflow_file, job_name, ok_before AS streak, count(*) AS len, min(job_started_at) AS start
  FROM o WHERE fail GROUP BY repo, workflow_file, job_name, ok_before
), best AS (
  SELECT *, row_number() OVER (PARTITION BY repo, workflow_file, job_name ORDER BY len DESC, start) AS k FROM st
)
SELECT g.repo, g.workflow_file, g.job_name, g.runs, CAST(b.len AS BIGINT) AS longest_streak, b.start AS streak_start,
       CAST(coalesce((SELECT max(len) FROM st c WHERE c.repo IS NOT DISTINCT FROM g.repo
                        AND c.workflow_file IS NOT DISTINCT FROM g.workflow_file
                        AND c.job_name IS NOT DISTINCT FROM g.job_name AND c.streak = g.ok_total), 0) AS BIGINT) AS current_streak
FROM g JOIN best b ON b.k = 1 AND b.repo IS NOT DISTINCT FROM g.repo
                  AND b.workflow_file IS NOT DISTINCT FROM g.workflow_file AND b.job_name IS NOT DISTINCT FROM g.job_name
