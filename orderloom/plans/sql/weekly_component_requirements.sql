WITH contributions AS (
    SELECT component_key, coalesce(lower(rtrim(from_location, ' ')), '') AS warehouse_key,
           date_trunc('week', due_date)::DATE AS due_week, call_key,
           per_unit * (trunc(ordered) * 100000)::HUGEINT AS exact,
           sign(exact) * (((abs(exact) + 500000000000000000) // 1000000000000000000 + 5) // 10)
               AS units
    FROM order_payload_lines o
    JOIN item_catalog USING (item_key)
    JOIN recipe_payload_lines r ON r.product_key = item_key AND r.is_current
    WHERE o.is_current AND mapped_status = 'RELEASED' AND due_date IS NOT NULL AND manufactured
      AND trunc(ordered) > 0 AND component_key IS NOT NULL AND per_unit IS NOT NULL
)
SELECT *, sum(required_qty) OVER (PARTITION BY component_key, warehouse_key ORDER BY due_week)
              AS cumulative_qty
FROM (
    SELECT component_key, warehouse_key, due_week, count(DISTINCT call_key) AS orders,
           (sum(units)::DECIMAL(30, 0) * 0.00001)::DECIMAL(38, 5) AS required_qty
    FROM contributions
    GROUP BY ALL
)
