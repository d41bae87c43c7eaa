-- Every valid order response, typed.
SELECT seq, request_key, call_key, fetched_at, is_current,
       left(root ->> 'customer_account_code', 30) AS customer_account_code,
       left(root ->> 'customer_name', 100) AS customer_name,
       left(root ->> 'customer_branch_code', 10) AS customer_branch_code,
       try_cast(left(root ->> 'document_date', 10) AS DATE) AS document_date,
       left(root ->> 'status', 50) AS status,
       left(root ->> 'warehouse_code', 4) AS warehouse_code,
       try_cast(left(root ->> 'due_date', 10) AS DATE) AS due_date,
       CASE lower(rtrim(status, ' '))
           WHEN 'cancelled' THEN 'CANCELLED' WHEN 'complete' THEN 'COMPLETE' ELSE 'RELEASED'
       END AS mapped_status,
       coalesce(json_array_length(lines), 0) > 0 AS has_lines
FROM valid_payloads
WHERE resource = 'order'
