-- The item that each folded code resolves to.
SELECT lower(rtrim(code, ' ')) AS item_key, id AS item_id, uom AS item_uom,
       is_active AS item_is_active,
       coalesce(lower(rtrim(category, ' ')) IN ('matt', 'base'), false) AS manufactured
FROM master_item
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY id) = 1
