SELECT order_key, field, document_id, stored_value, erp_value,
       has_lines AND field <> 'erp_location' AS fixed_by_sync
FROM (
    SELECT call_key AS order_key, d.id AS document_id, has_lines,
           unnest(['trading_partner_code', 'trading_partner_description', 'status', 'erp_location',
                   'due_date']) AS field,
           unnest([trading_partner_code, trading_partner_description, d.status, erp_location,
                   d.due_date::VARCHAR]) AS stored_value,
           unnest([customer_account_code, customer_name, mapped_status, warehouse_code,
                   o.due_date::VARCHAR]) AS erp_value
    FROM order_payloads o
    JOIN document_index d ON d.number_key = call_key
    WHERE is_current
)
WHERE lower(rtrim(stored_value, ' ')) IS DISTINCT FROM lower(rtrim(erp_value, ' '))
