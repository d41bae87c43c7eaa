SELECT document_id, line_no::VARCHAR AS line_number, item_id, ordered AS qty,
       0::DECIMAL(19, 5) AS action_qty, measure AS uom, false AS completed, line_comment,
       from_location, NULL::VARCHAR AS to_location, NULL::VARCHAR AS line_type,
       NULL::BOOLEAN AS multiple_entries, TIMESTAMP '2025-03-01' AS audit_date,
       'INTEGRATION' AS audit_user, pos
FROM incoming_lines p
WHERE item_id IS NOT NULL
  AND line_no NOT IN (SELECT line_no FROM keyed_lines l WHERE l.document_id = p.document_id)
