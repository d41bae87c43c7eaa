SELECT call_key, seq, stock_code, stock_description, measure, active, stock_category,
       product_group, id
FROM item_payloads
WHERE is_current
