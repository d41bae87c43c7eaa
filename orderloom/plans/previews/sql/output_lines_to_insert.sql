SELECT document_id, '0' AS line_number, item_id, quantity AS qty, 0::DECIMAL(19, 5) AS action_qty,
       NULL::VARCHAR AS uom, false AS completed, NULL::VARCHAR AS line_comment,
       NULL::VARCHAR AS from_location, warehouse_code AS to_location, 'OUTPUT' AS line_type,
       NULL::BOOLEAN AS multiple_entries, TIMESTAMP '2025-03-01' AS audit_date,
       'INTEGRATION' AS audit_user
FROM jobs_in_hand j
WHERE item_id IS NOT NULL
  AND item_id NOT IN (SELECT item_id FROM document_detail l WHERE l.document_id = j.document_id)
