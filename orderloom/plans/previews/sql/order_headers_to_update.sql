-- The stored headers of current orders with lines, with the orders' values.
SELECT h.* REPLACE (o.customer_account_code AS description,
                    o.customer_account_code AS trading_partner_code,
                    o.customer_name AS trading_partner_description,
                    o.mapped_status AS status, o.due_date AS due_date,
                    TIMESTAMP '2025-03-01' AS audit_date, 'INTEGRATION' AS audit_user)
FROM document_header h
JOIN order_payloads o ON o.call_key = lower(rtrim(h.doc_number, ' '))
WHERE o.is_current AND o.has_lines
