-- The distinct links from a job to a configured job that follows it.
SELECT DISTINCT p.job_id, p.job_type, c.job_id AS child_id, c.job_type AS child_type
FROM (SELECT job_id, job_type, unnest(next_jobs) AS entry FROM job_configs) p
JOIN job_configs c ON c.job_id = p.entry.id AND c.job_type = p.entry.type
