SELECT document_id, item_id, pos, item_uom, demand, warehouse_code,
       component_key = product_key AS is_product
FROM components_in_hand
