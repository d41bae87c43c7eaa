SELECT l.id, line_no, l.item_id, l.qty, p.pos, p.item_id AS sent_item_id, p.ordered
FROM keyed_lines l
JOIN last_incoming_lines p USING (document_id, line_no)
