SELECT id, document_id, item_id, item_lines, coalesce(item_lines > 1, was) AS multiple_entries,
       multiple_entries IS DISTINCT FROM was AS changed
FROM (
    SELECT id, document_id, item_id, multiple_entries AS was,
           nullif(count(item_id) OVER (PARTITION BY document_id, item_id), 0) AS item_lines
    FROM stored_order_lines
)
