SELECT id AS stored_id, * FROM items_after_update
UNION ALL SELECT NULL, * FROM items_to_insert
