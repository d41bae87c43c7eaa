SELECT (SELECT coalesce(max(id), 0) FROM document_detail)
           + row_number() OVER (ORDER BY document_id, line_number::BIGINT NULLS FIRST, pos) AS id,
       document_id, line_number, item_id
FROM order_lines_to_insert
