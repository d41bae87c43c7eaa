-- Every line of every valid recipe response. DuckDB divides decimals as doubles, so the quantity
-- per unit is worked out in integers, in units of 1e-19.
SELECT r.*, pos,
       left(line ->> 'stock_code', 25) AS stock_code,
       try_cast(line ->> 'quantity_required' AS DECIMAL(19, 3)) AS quantity_required,
       lower(rtrim(stock_code, ' ')) AS component_key,
       sign(quantity_required) * sign(recipe_yield) * (
           (abs(quantity_required * 2000)::HUGEINT * 10000000000000000000
               + abs(recipe_yield * 1000)::HUGEINT)
           // nullif(abs(recipe_yield * 2000)::HUGEINT, 0)) AS per_unit
FROM recipe_payloads r
JOIN payload_elements e ON e.resource = 'recipe' AND e.seq = r.seq
