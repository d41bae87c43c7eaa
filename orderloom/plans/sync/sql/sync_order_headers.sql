SELECT id AS stored_id, * FROM order_headers_after_update
UNION ALL SELECT NULL, * FROM order_headers_to_insert
