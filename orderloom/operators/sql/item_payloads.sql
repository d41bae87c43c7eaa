-- Every valid item response, typed.
SELECT seq, call_key, fetched_at, is_current,
       left(root ->> 'stock_code', 50) AS stock_code,
       left(root ->> 'stock_description', 150) AS stock_description,
       left(root ->> 'measure', 20) AS measure,
       left(root ->> 'active', 10) AS active,
       left(root ->> 'stock_category', 20) AS stock_category,
       left(root ->> 'product_group', 30) AS product_group,
       left(root ->> 'id', 50) AS id,
       lower(rtrim(stock_code, ' ')) AS item_key,
       coalesce(lower(rtrim(active, ' ')) = 'true', false) AS is_active
FROM valid_payloads
WHERE resource = 'item'
