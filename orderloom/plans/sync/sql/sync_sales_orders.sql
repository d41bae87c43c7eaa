SELECT call_key AS order_key, id AS stored_id, line_number, code_key AS item_key, qty, action_qty,
       uom, line_comment, from_location,
       if(item IS NULL, multiple_entries, count(*) OVER (PARTITION BY call_key, item) > 1)
           AS multiple_entries,
       audit_date, audit_user
FROM synced_order_lines
LEFT JOIN synced_items USING (item)
