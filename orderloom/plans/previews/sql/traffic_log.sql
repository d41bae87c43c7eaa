SELECT * FROM response_log_entries
UNION ALL SELECT TIMESTAMP '2025-03-01', body, 'job_request', 'job_put', NULL FROM job_bodies
