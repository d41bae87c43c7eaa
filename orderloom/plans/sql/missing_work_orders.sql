SELECT l.id AS line_id, l.doc_number, l.job_key, w.id AS work_order_id, l.item_id, l.qty,
       CASE WHEN a.accepted IS NULL THEN 'no_ack'
            WHEN a.accepted = 0 THEN 'put_failed'
            WHEN j.seq IS NULL THEN 'no_job'
            WHEN r.seq IS NULL THEN 'no_recipe'
            ELSE 'not_synced' END AS cause
FROM stored_order_lines l
LEFT JOIN document_index w ON w.number_key = l.job_key
LEFT JOIN (
    SELECT call_key, count(*) FILTER (http_status = 200) AS accepted
    FROM responses WHERE resource = 'job_put' GROUP BY ALL
) a ON a.call_key = l.job_key
LEFT JOIN job_payloads j ON j.call_key = l.job_key AND j.is_current
LEFT JOIN recipe_payloads r ON r.product_key = j.product_key AND r.is_current
WHERE l.manufactured AND l.status_key = 'released'
  AND NOT EXISTS (SELECT 1 FROM document_detail d WHERE d.document_id = w.id)
