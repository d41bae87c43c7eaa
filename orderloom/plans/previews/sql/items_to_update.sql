-- The stored items that a current payload describes, with its values.
SELECT i.* REPLACE (p.stock_code AS code, p.stock_description AS description, p.measure AS uom,
                    p.is_active AS is_active, p.stock_category AS category,
                    p.product_group AS item_type)
FROM master_item i
JOIN incoming_items p ON p.item_key = lower(rtrim(i.code, ' '))
