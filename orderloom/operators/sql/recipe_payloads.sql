-- Every valid recipe response, typed.
SELECT seq, call_key AS product_key, fetched_at, is_current,
       try_cast(root ->> 'recipe_yield' AS DECIMAL(19, 3)) AS recipe_yield
FROM valid_payloads
WHERE resource = 'recipe'
