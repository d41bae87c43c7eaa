SELECT l.* EXCLUDE (line_no, line_type_key) REPLACE (
           coalesce(p.item_id, l.item_id) AS item_id,
           if(p.ordered >= 0, p.ordered, l.qty) AS qty,
           if(p.pos IS NULL, l.uom, p.measure) AS uom,
           if(p.pos IS NULL, l.line_comment, p.line_comment) AS line_comment,
           if(p.pos IS NULL, l.from_location, p.from_location) AS from_location,
           if(p.pos IS NULL, l.audit_date, TIMESTAMP '2025-03-01') AS audit_date,
           if(p.pos IS NULL, l.audit_user, 'INTEGRATION') AS audit_user)
FROM order_lines_in_hand l
LEFT JOIN last_incoming_lines p
    ON p.document_id = l.document_id AND p.line_no = if(l.action_qty <> 0, NULL, l.line_no)
