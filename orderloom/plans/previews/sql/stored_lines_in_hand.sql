SELECT l.*, d.number_key AS call_key
FROM document_detail l
JOIN document_index d ON d.id = l.document_id
WHERE d.number_key IN (SELECT call_key FROM responses WHERE resource = 'order')
