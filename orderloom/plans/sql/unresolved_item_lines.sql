SELECT resource, source_key, pos, stock_code,
       CASE WHEN stock_code IS NULL THEN 'no_code'
            WHEN code_key IN (SELECT item_key FROM incoming_items) THEN 'not_synced'
            ELSE 'unknown' END AS cause
FROM (
    SELECT 'order' AS resource, call_key AS source_key, pos, stock_code, item_key AS code_key,
           is_current
    FROM order_payload_lines
    UNION ALL SELECT 'job', call_key, 0, stock_code, product_key, is_current FROM job_payloads
    UNION ALL
    SELECT 'recipe', product_key, pos, stock_code, component_key, is_current
    FROM recipe_payload_lines
)
ANTI JOIN item_catalog ON item_key = code_key
WHERE is_current
