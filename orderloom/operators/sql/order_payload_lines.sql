-- Every line of every valid order response, typed.
SELECT o.*, pos,
       try_cast(line ->> 'line_no' AS INT) AS line_no,
       left(line ->> 'warehouse', 4) AS warehouse,
       left(line ->> 'measure', 5) AS measure,
       left(line ->> 'stock_code', 25) AS stock_code,
       left(line ->> 'description', 60) AS description,
       try_cast(line ->> 'ordered' AS DECIMAL(19, 5)) AS ordered,
       lower(rtrim(stock_code, ' ')) AS item_key,
       left(description, 50) AS line_comment,
       if(lower(rtrim(warehouse, ' ')) = 'cptm', 'CPTB', warehouse) AS from_location
FROM order_payloads o
JOIN payload_elements e ON e.resource = 'order' AND e.seq = o.seq
