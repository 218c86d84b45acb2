WITH ids AS (SELECT DISTINCT snapshot, job_id FROM snapshot_jobs WHERE job_id IS NOT NULL),
n AS (SELECT snapshot, count(*) AS jobs FROM ids GROUP BY snapshot),
p AS (
  SELECT a.snapshot AS snapshot_a, b.snapshot AS snapshot_b, count(*) AS shared_jobs
  FROM ids a JOIN ids b ON a.job_id = b.job_id AND a.snapshot < b.snapshot
  GROUP BY a.snapshot, b.snapshot
)
SELECT p.snapshot_a, p.snapshot_b, p.shared_jobs, na.jobs - p.shared_jobs AS only_a, nb.jobs - p.shared_jobs AS only_b
FROM p JOIN n na ON na.snapshot = p.snapshot_a JOIN n nb ON nb.snapshot = p.snapshot_b
