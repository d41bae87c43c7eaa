SELECT id, document_id, line_number, action_qty
FROM order_lines_in_hand l
WHERE line_no NOT IN (SELECT line_no FROM incoming_lines p WHERE p.document_id = l.document_id)
