SELECT document_id, item_id, count(*) AS item_lines
FROM document_detail
WHERE document_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
HAVING item_lines > 1
