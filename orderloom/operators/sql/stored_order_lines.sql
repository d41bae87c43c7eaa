-- Sales order lines with their header, item and job number.
SELECT l.*, h.doc_number, h.status_key, h.create_date, h.due_date, i.code,
       concat(h.doc_number, '_', l.line_number) AS job_no,
       lower(rtrim(job_no, ' ')) AS job_key,
       coalesce(lower(rtrim(i.category, ' ')) IN ('matt', 'base'), false) AS manufactured
FROM keyed_lines l
JOIN keyed_headers h ON h.id = l.document_id AND h.type_key = 'order'
LEFT JOIN master_item i ON i.id = l.item_id
