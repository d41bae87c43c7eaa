SELECT logged_at, payload, log_label FROM payload_log
UNION ALL SELECT logged_at, payload, log_label FROM response_log_entries
