-- needs: jobs
SELECT * FROM jobs WHERE job_name LIKE '%lint%'
