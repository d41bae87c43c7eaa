SELECT * FROM master_item WHERE id NOT IN (SELECT id FROM items_to_update)
UNION ALL SELECT * FROM items_to_update
