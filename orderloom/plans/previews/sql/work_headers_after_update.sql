SELECT * FROM document_header WHERE id NOT IN (SELECT id FROM work_headers_to_update)
UNION ALL SELECT * FROM work_headers_to_update
