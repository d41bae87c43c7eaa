SELECT (SELECT coalesce(max(id), 0) FROM master_item) + row_number() OVER (ORDER BY item_key) AS id,
       stock_code AS code, stock_code AS formatted_code, stock_description AS description,
       measure AS uom, is_active, stock_category AS category, product_group AS item_type,
       p.id AS erp_identification, TIMESTAMP '2025-03-01' AS audit_date, 'INTEGRATION' AS audit_user
FROM incoming_items p
WHERE item_key NOT IN (SELECT item_key FROM item_catalog)
