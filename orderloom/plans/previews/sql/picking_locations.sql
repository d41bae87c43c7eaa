SELECT call_key, pos, warehouse_code, warehouse, from_location
FROM order_payload_lines
WHERE is_current
