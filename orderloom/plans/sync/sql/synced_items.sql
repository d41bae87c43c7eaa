-- Each item's code and category once the items on current orders are synced.
WITH incoming AS (
    SELECT * FROM item_payloads
    WHERE is_current AND item_key IS NOT NULL
      AND call_key IN (SELECT item_key FROM order_payload_lines WHERE is_current)
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT coalesce(i.id::TEXT, 'new ' || p.item_key) AS item,
       coalesce(p.stock_code, i.code) AS code,
       coalesce(p.item_key, lower(rtrim(i.code, ' '))) AS code_key,
       lower(rtrim(if(p.seq IS NULL, i.category, p.stock_category), ' ')) AS category_key,
       row_number() OVER (PARTITION BY code_key ORDER BY i.id) = 1 AS resolves
FROM master_item i
FULL JOIN incoming p ON p.item_key = lower(rtrim(i.code, ' '))
