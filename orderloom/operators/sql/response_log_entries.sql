-- The log entry of each response that must be kept.
SELECT fetched_at AS logged_at, body AS payload,
       CASE resource
           WHEN 'report' THEN 'report'
           WHEN 'order' THEN concat('order ', request_key)
           WHEN 'job_put' THEN 'job_response'
           ELSE resource || '_failed'
       END AS log_label,
       resource, seq
FROM responses
WHERE resource IN ('report', 'order', 'job_put') OR coalesce(http_status, 0) <> 200
