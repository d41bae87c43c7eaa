SELECT * FROM (
    SELECT item_key, i.id AS stored_id, if(i.id IS NULL, 'insert', 'update') AS change_type,
           unnest(['code', 'description', 'uom', 'category', 'item_type', 'is_active']) AS field,
           unnest([code, description, uom, category, item_type, i.is_active::VARCHAR]) AS old_value,
           unnest([stock_code, stock_description, measure, stock_category, product_group,
                   p.is_active::VARCHAR]) AS new_value,
           seq
    FROM incoming_items p
    LEFT JOIN master_item i ON lower(rtrim(i.code, ' ')) = item_key
)
WHERE old_value IS DISTINCT FROM new_value
