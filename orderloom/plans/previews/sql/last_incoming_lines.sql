-- The last resolved payload line of each line number.
SELECT * FROM incoming_lines
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_id, line_no ORDER BY pos DESC) = 1
