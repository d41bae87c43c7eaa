-- The payload lines of those orders, with their item if the code resolves.
SELECT o.document_id, p.*, c.item_id
FROM order_payload_lines p
JOIN orders_in_hand o USING (seq)
LEFT JOIN item_catalog c USING (item_key)
