-- The current jobs that have a stored header and a current recipe.
SELECT j.*, d.id AS document_id, c.item_id
FROM job_payloads j
JOIN document_index d ON d.number_key = j.call_key
LEFT JOIN item_catalog c ON c.item_key = j.product_key
WHERE j.is_current AND j.product_key IN (SELECT product_key FROM recipe_payloads WHERE is_current)
