-- The exact product is in units of 1e-24. It is rounded to 6 places and then to 5.
SELECT job_key, pos, product_key, component_key, item_id, warehouse_code,
       ((sign(exact) * (((abs(exact) + 500000000000000000) // 1000000000000000000 + 5) // 10))
           ::DECIMAL(19, 0) * 0.00001)::DECIMAL(19, 5) AS demand
FROM (
    SELECT j.call_key AS job_key, j.warehouse_code, r.*,
           per_unit * (quantity * 100000)::HUGEINT AS exact
    FROM job_payloads j
    JOIN recipe_payload_lines r USING (product_key)
    WHERE j.is_current AND r.is_current
)
LEFT JOIN item_catalog ON item_key = component_key
