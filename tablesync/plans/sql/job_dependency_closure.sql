-- uses: closure
SELECT job_id, job_type, child_id AS downstream_job_id, child_type AS downstream_job_type, hops FROM closure
