SELECT * FROM document_header WHERE id NOT IN (SELECT id FROM order_headers_to_update)
UNION ALL SELECT * FROM order_headers_to_update
