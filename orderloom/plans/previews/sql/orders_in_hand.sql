-- The current orders that have a stored header.
SELECT o.*, d.id AS document_id
FROM order_payloads o
JOIN document_index d ON d.number_key = o.call_key
WHERE o.is_current
