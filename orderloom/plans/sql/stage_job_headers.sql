SELECT * EXCLUDE (product_key) RENAME (call_key AS job_key) FROM job_payloads
