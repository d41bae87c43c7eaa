SELECT * EXCLUDE (is_current, status, product_key) FROM job_payloads WHERE is_current
