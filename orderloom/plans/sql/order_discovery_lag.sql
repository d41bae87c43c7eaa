SELECT order_key, first_reported, days_reported, first_fetched, d.create_date AS stored_at,
       CASE WHEN d.id IS NOT NULL THEN 'stored' WHEN first_fetched IS NOT NULL THEN 'fetched'
            ELSE 'reported' END AS stage,
       date_diff('second', first_reported, if(d.id IS NULL, TIMESTAMP '2025-03-01', stored_at))
           AS lag_seconds
FROM (
    SELECT order_key, min(fetched_at) AS first_reported,
           count(DISTINCT fetched_at::DATE) AS days_reported
    FROM report_references GROUP BY ALL
)
LEFT JOIN (
    SELECT call_key AS order_key, min(fetched_at) AS first_fetched
    FROM responses WHERE resource = 'order' AND http_status = 200 GROUP BY ALL
) USING (order_key)
LEFT JOIN document_index d ON d.number_key = order_key
