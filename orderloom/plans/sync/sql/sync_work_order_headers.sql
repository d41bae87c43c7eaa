SELECT id AS stored_id, * FROM work_headers_after_update
UNION ALL SELECT NULL, * FROM work_headers_to_insert
