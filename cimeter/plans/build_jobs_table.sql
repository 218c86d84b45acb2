-- needs: jobs
SELECT * FROM jobs
