SELECT resource, lower(rtrim(spelling, ' ')) AS call_key, http_method,
       prefix || url_encode(rtrim(min(spelling), ' ')) AS path
FROM (
    SELECT 'report' AS resource, '' AS spelling
    UNION ALL SELECT 'order', reference FROM discover_new_orders
    UNION ALL SELECT 'item', stock_code FROM order_payload_lines WHERE is_current
    UNION ALL SELECT 'job_put', job_no FROM stored_order_lines WHERE manufactured
    UNION ALL SELECT 'job', request_key FROM job_acks WHERE http_status = 200
    UNION ALL SELECT 'recipe', stock_code FROM job_payloads WHERE is_current
)
JOIN erp_endpoints USING (resource)
WHERE spelling IS NOT NULL
GROUP BY resource, call_key, http_method, prefix
