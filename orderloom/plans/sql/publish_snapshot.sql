SELECT 'master_item' AS table_name, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM master_item
UNION ALL SELECT 'document_header', count(*), min(id), max(id) FROM document_header
UNION ALL SELECT 'document_detail', count(*), min(id), max(id) FROM document_detail
