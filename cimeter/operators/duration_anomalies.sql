-- needs: jobs
WITH s AS (SELECT * FROM jobs WHERE conclusion = 'success'),
g AS (
  SELECT repo, workflow_file, job_name, median(duration_sec) AS med
  FROM s GROUP BY repo, workflow_file, job_name HAVING count(*) >= 10
), d AS (
  SELECT s.job_id, s.repo, s.workflow_file, s.job_name, s.duration_sec, g.med
  FROM s JOIN g ON s.repo IS NOT DISTINCT FROM g.repo AND s.workflow_file IS NOT DISTINCT FROM g.workflow_file
               AND s.job_name IS NOT DISTINCT FROM g.job_name
), m AS (
  SELECT repo, workflow_file, job_name, median(abs(duration_sec - med)) AS mad
  FROM d GROUP BY repo, workflow_file, job_name
)
SELECT d.job_id, d.repo, d.workflow_file, d.job_name, d.duration_sec, CAST(d.med AS DOUBLE) AS med,
       CAST(m.mad AS DOUBLE) AS mad,
       CAST(round(CAST((d.duration_sec - d.med) / m.mad AS DECIMAL(38,10)), 2) AS DOUBLE) AS score
FROM d JOIN m ON d.repo IS NOT DISTINCT FROM m.repo AND d.workflow_file IS NOT DISTINCT FROM m.workflow_file
             AND d.job_name IS NOT DISTINCT FROM m.job_name
WHERE m.mad > 0 AND d.duration_sec > d.med + 3 * m.mad
