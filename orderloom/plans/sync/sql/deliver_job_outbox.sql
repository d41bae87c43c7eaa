SELECT job_key, payloads, count(seq) AS attempts,
       last(http_status ORDER BY fetched_at, seq) AS last_status,
       min(fetched_at) FILTER (http_status = 200) AS acknowledged_at,
       CASE WHEN acknowledged_at IS NOT NULL THEN 'acknowledged'
            WHEN attempts = 0 THEN 'pending' ELSE 'failed' END AS state
FROM (
    SELECT lower(rtrim(job_no, ' ')) AS job_key, count(*) AS payloads FROM create_jobs GROUP BY ALL
)
LEFT JOIN responses ON resource = 'job_put' AND call_key = job_key
GROUP BY job_key, payloads
