SELECT l.id AS line_id, o.call_key AS order_key,
       CASE WHEN o.mapped_status = 'CANCELLED' THEN 'order_cancelled'
            WHEN p.pos IS NULL THEN 'line_removed'
            WHEN p.item_id <> l.item_id OR (l.item_id IS NULL AND p.item_id IS NOT NULL)
                THEN 'item_changed'
            WHEN p.ordered <> l.qty AND p.ordered < l.action_qty THEN 'below_worked'
            WHEN p.ordered <> l.qty THEN 'qty_changed'
       END AS reason,
       l.qty, l.action_qty, p.stock_code AS erp_stock_code, p.ordered
FROM keyed_lines l
JOIN orders_in_hand o USING (document_id)
LEFT JOIN (
    SELECT * FROM incoming_lines
    QUALIFY row_number() OVER (PARTITION BY document_id, line_no ORDER BY pos DESC) = 1
) p USING (document_id, line_no)
WHERE l.action_qty <> 0 AND reason IS NOT NULL
