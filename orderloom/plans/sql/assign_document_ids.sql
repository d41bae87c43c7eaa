SELECT document_key, k.doc_type, d.id IS NULL AS is_new,
       coalesce(d.id, (SELECT coalesce(max(id), 0) FROM document_header)
           + row_number() OVER (PARTITION BY d.id IS NULL ORDER BY document_key)) AS id
FROM (
    SELECT call_key AS document_key, min(doc_type) AS doc_type
    FROM (
        SELECT call_key, 'ORDER' AS doc_type FROM order_payloads WHERE is_current AND has_lines
        UNION ALL SELECT call_key, 'WORKORDER' FROM job_payloads WHERE is_current
    )
    GROUP BY call_key
) k
LEFT JOIN document_index d ON d.number_key = document_key
