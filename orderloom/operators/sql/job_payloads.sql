-- Every valid job response, typed.
SELECT seq, call_key, is_current,
       left(root ->> 'job_no', 30) AS job_no,
       left(root ->> 'job_description', 100) AS job_description,
       try_cast(root ->> 'date_created' AS TIMESTAMP) AS date_created,
       try_cast(root ->> 'date_last_modified' AS TIMESTAMP) AS date_last_modified,
       (root ->> 'active') IN ('true', '1') AS active,
       if(active, 'RELEASED', 'COMPLETE') AS status,
       left(root ->> 'warehouse_code', 10) AS warehouse_code,
       left(root ->> 'stock_code', 25) AS stock_code,
       try_cast(root ->> 'quantity' AS DECIMAL(19, 5)) AS quantity,
       left(root ->> 'delivery_details', 50) AS delivery_details,
       lower(rtrim(stock_code, ' ')) AS product_key
FROM valid_payloads
WHERE resource = 'job'
