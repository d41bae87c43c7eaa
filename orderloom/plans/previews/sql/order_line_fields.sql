SELECT call_key, pos, customer_account_code, customer_name, customer_branch_code, document_date,
       status, warehouse_code, due_date, line_no, warehouse, measure, stock_code, description,
       ordered::DECIMAL(18, 5) AS ordered
FROM order_payload_lines
WHERE is_current
