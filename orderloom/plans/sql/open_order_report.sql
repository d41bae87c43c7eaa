SELECT call_key AS order_key, pos, line_no, stock_code, ordered, customer_account_code,
       document_date, due_date
FROM order_payload_lines
WHERE is_current AND mapped_status = 'RELEASED' AND ordered <> 0
