-- The components in hand that are surely on no line, even a new OUTPUT line, with their numbers.
WITH present AS (
    SELECT document_id, item_id, line_no FROM keyed_lines
    UNION ALL SELECT document_id, item_id, 0 FROM output_lines_to_insert
)
SELECT *, (SELECT coalesce(max(line_no), 0) FROM present p WHERE p.document_id = c.document_id)
              + row_number() OVER (PARTITION BY document_id ORDER BY item_id, pos) AS line_number
FROM components_in_hand c
WHERE item_id NOT IN (SELECT item_id FROM present p WHERE p.document_id = c.document_id)
