SELECT document_id, line_number::VARCHAR AS line_number, item_id, demand AS qty,
       0::DECIMAL(19, 5) AS action_qty, NULL::VARCHAR AS uom, false AS completed,
       NULL::VARCHAR AS line_comment, warehouse_code AS from_location, NULL::VARCHAR AS to_location,
       'INPUT' AS line_type, NULL::BOOLEAN AS multiple_entries,
       TIMESTAMP '2025-03-01' AS audit_date,
       'INTEGRATION' AS audit_user, pos
FROM missing_components
