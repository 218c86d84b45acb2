SELECT runner_label, runner_os,
       CASE WHEN lower(runner_os) LIKE '%ubuntu%' OR lower(runner_os) LIKE '%linux%' THEN 'Linux'
            WHEN lower(runner_os) LIKE '%windows%' THEN 'Windows'
            WHEN lower(runner_os) LIKE '%macos%' THEN 'macOS'
            ELSE 'Other' END AS os_category,
       coalesce(runner_label LIKE '%slim%', false) AS is_slim,
       count(*) AS jobs
FROM snapshot_jobs GROUP BY runner_label, runner_os
