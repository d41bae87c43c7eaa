SELECT * EXCLUDE (line_no, line_type_key)
FROM order_lines_in_hand
WHERE id NOT IN (SELECT id FROM lines_absent_from_payload WHERE action_qty = 0)
