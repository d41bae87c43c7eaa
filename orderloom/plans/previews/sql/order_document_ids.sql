SELECT call_key, seq, d.id AS document_id
FROM order_payloads
LEFT JOIN document_index d ON d.number_key = call_key
WHERE is_current
