WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(job_completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') AND substr(job_completed_at, 1, 4) <> '0000' THEN try_cast(regexp_replace(job_completed_at, 'Z$', '') AS TIMESTAMP) END AS end_ts FROM snapshot_jobs WHERE job_id IS NOT NULL
), w AS (
  SELECT job_id, status, conclusion,
         row_number() OVER (PARTITION BY job_id ORDER BY end_ts DESC NULLS LAST, snapshot DESC,
                            status DESC NULLS LAST, conclusion DESC NULLS LAST) AS rn
  FROM r
), v AS (
  SELECT job_id, count(*) AS copies,
         count(DISTINCT (repo, workflow_name, workflow_file, run_id, run_number, event, branch, run_started_at,
                         job_name, runner_label, runner_os, runner_group, status, conclusion, job_started_at,
                         job_completed_at, duration_sec)) AS variants,
         min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot
  FROM r GROUP BY job_id
)
SELECT v.job_id, v.copies, v.variants, v.first_snapshot, v.last_snapshot,
       w.status AS final_status, w.conclusion AS final_conclusion
FROM v JOIN w ON w.job_id = v.job_id AND w.rn = 1
WHERE v.variants > 1
