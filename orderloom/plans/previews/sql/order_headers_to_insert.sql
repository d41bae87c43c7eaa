SELECT (SELECT coalesce(max(id), 0) FROM document_header)
           + row_number() OVER (ORDER BY call_key) AS id,
       rtrim(request_key, ' ') AS doc_number, customer_account_code AS description,
       customer_account_code AS trading_partner_code, customer_name AS trading_partner_description,
       TIMESTAMP '2025-03-01' AS create_date, mapped_status AS status, 'ORDER' AS doc_type,
       warehouse_code AS erp_location, due_date, TIMESTAMP '2025-03-01' AS audit_date,
       'INTEGRATION' AS audit_user
FROM order_payloads
WHERE is_current AND has_lines AND call_key NOT IN (SELECT number_key FROM document_index)
