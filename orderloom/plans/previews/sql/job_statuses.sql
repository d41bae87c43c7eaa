SELECT call_key, active, status FROM job_payloads WHERE is_current
