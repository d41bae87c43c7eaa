SELECT j.call_key AS job_key, product_key, j.quantity, j.warehouse_code, r.pos, r.stock_code
FROM job_payloads j
JOIN recipe_payload_lines r USING (product_key)
WHERE j.is_current AND r.is_current
