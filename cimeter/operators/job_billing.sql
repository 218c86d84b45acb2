-- needs: jobs
SELECT job_id, duration_sec, billed_min FROM jobs
