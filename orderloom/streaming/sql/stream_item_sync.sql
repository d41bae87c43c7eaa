SELECT i.id AS stored_id, coalesce(p.stock_code, i.code) AS code,
       if(p.seq IS NULL, i.description, p.stock_description) AS description,
       if(p.seq IS NULL, i.uom, p.measure) AS uom,
       if(p.seq IS NULL, i.category, p.stock_category) AS category,
       if(p.seq IS NULL, i.item_type, p.product_group) AS item_type,
       coalesce(p.is_active, i.is_active) AS is_active, p.seq AS applied_seq
FROM master_item i
FULL JOIN (
    SELECT * FROM item_payloads
    WHERE item_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY fetched_at DESC, seq DESC) = 1
) p ON p.item_key = lower(rtrim(i.code, ' '))
