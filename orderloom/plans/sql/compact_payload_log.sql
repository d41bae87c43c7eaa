SELECT log_label, coalesce(sha256(payload), '') AS payload_sha256,
       coalesce(strlen(payload), 0) AS payload_bytes, count(*) AS entries,
       min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM payload_log
GROUP BY log_label, payload
