SELECT job_key, payloads, coalesce(a.attempts, 0) AS attempts, a.http_status AS last_status,
       acknowledged_at,
       CASE WHEN acknowledged_at IS NOT NULL THEN 'acknowledged'
            WHEN a.attempts IS NULL THEN 'pending' ELSE 'failed' END AS state
FROM (
    SELECT lower(rtrim(job_no, ' ')) AS job_key, count(*) AS payloads FROM job_bodies GROUP BY ALL
)
LEFT JOIN (
    SELECT call_key AS job_key, min(fetched_at) AS acknowledged_at
    FROM responses WHERE resource = 'job_put' AND http_status = 200 GROUP BY ALL
) USING (job_key)
LEFT JOIN latest_answers a ON a.resource = 'job_put' AND a.call_key = job_key
