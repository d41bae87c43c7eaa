SELECT l.* REPLACE (
           if(c.demand >= coalesce(l.action_qty, 0), c.demand, l.qty) AS qty,
           if(c.is_last, c.item_uom, l.uom) AS uom,
           if(c.is_last, c.warehouse_code, l.from_location) AS from_location,
           if(c.is_last, TIMESTAMP '2025-03-01', l.audit_date) AS audit_date,
           if(c.is_last, 'INTEGRATION', l.audit_user) AS audit_user)
FROM document_detail l
LEFT JOIN components_in_hand c
    ON c.document_id = l.document_id AND c.item_id = l.item_id AND c.is_last
WHERE l.document_id IN (SELECT document_id FROM jobs_in_hand)
