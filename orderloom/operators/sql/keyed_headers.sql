-- The headers with their folded number, type and status.
SELECT *, lower(rtrim(doc_number, ' ')) AS number_key, lower(rtrim(doc_type, ' ')) AS type_key,
       lower(rtrim(status, ' ')) AS status_key
FROM document_header
