SELECT (SELECT coalesce(max(id), 0) FROM document_header)
           + row_number() OVER (ORDER BY call_key) AS id,
       job_no AS doc_number, job_description AS description,
       delivery_details AS trading_partner_code, NULL::VARCHAR AS trading_partner_description,
       date_created AS create_date, status, 'WORKORDER' AS doc_type, warehouse_code AS erp_location,
       NULL::DATE AS due_date, date_last_modified AS audit_date, 'INTEGRATION' AS audit_user
FROM job_payloads
WHERE is_current AND call_key NOT IN (SELECT number_key FROM document_index)
