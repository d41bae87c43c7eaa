-- The stored headers of current jobs, with the jobs' values.
SELECT h.* REPLACE (j.delivery_details AS trading_partner_code, j.warehouse_code AS erp_location,
                    TIMESTAMP '2025-03-01' AS audit_date)
FROM document_header h
JOIN job_payloads j ON j.call_key = lower(rtrim(h.doc_number, ' '))
WHERE j.is_current
