SELECT seq, pos, call_key AS order_key, is_current, customer_account_code, customer_name,
       customer_branch_code, mapped_status AS status, warehouse_code, due_date, line_no, stock_code,
       measure, ordered, line_comment, from_location
FROM order_payload_lines
