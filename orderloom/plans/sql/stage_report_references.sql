SELECT seq, order_key, fetched_at, wrapper_name, min(reference) AS reference,
       count(*) AS report_rows
FROM report_references
GROUP BY ALL
