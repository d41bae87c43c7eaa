SELECT call_key, seq, customer_account_code, customer_name, customer_branch_code, document_date,
       status, warehouse_code, due_date
FROM order_payload_lines
WHERE is_current AND pos = 0
