SELECT a.seq AS ack_seq, a.call_key AS job_key, a.fetched_at AS acknowledged_at,
       j.seq IS NOT NULL AS confirmed, j.seq AS confirmed_seq, j.fetched_at AS confirmed_at
FROM responses a
LEFT JOIN responses j
    ON j.resource = 'job' AND j.http_status = 200 AND j.call_key = a.call_key
   AND j.fetched_at BETWEEN a.fetched_at AND a.fetched_at + INTERVAL 10 MINUTE
WHERE a.resource = 'job_put' AND a.http_status = 200 AND a.call_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY j.fetched_at, j.seq) = 1
