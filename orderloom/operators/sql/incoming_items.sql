-- The latest current payload of each item.
SELECT * FROM item_payloads
WHERE is_current AND item_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY fetched_at DESC, seq DESC) = 1
