SELECT call_key, pos, description, line_comment, customer_name,
       left(customer_name, 50) AS job_customer_name
FROM order_payload_lines
WHERE is_current
