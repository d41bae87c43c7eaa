SELECT id, qty, action_qty, demand, if(demand >= coalesce(action_qty, 0), demand, qty) AS next_qty
FROM document_detail
JOIN components_in_hand USING (document_id, item_id)
WHERE is_last
