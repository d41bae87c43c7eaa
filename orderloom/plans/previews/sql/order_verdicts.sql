SELECT c.call_key, seq, reason, customer_account_code, customer_name, customer_branch_code,
       document_date, status, warehouse_code, due_date
FROM checked_payloads c
LEFT JOIN order_payloads USING (seq)
WHERE resource = 'order'
