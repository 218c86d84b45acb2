-- needs: jobs
SELECT job_name, count(*) AS total, count(*) FILTER (WHERE conclusion = 'failure') AS failures,
       CAST(round(CAST(count(*) FILTER (WHERE conclusion = 'failure') * 100.0 / count(*) AS DECIMAL(38,10)), 1) AS DOUBLE) AS fail_pct
FROM jobs
GROUP BY job_name
HAVING count(*) >= 10
ORDER BY fail_pct DESC, job_name
