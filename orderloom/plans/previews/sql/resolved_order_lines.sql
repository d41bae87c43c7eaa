SELECT call_key, pos, stock_code, item_id, item_uom
FROM order_payload_lines
JOIN item_catalog USING (item_key)
WHERE is_current
