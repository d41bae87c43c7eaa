SELECT order_key, min(reference) AS reference, count(*) AS report_rows,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM report_references
GROUP BY order_key
