-- The stored lines of those orders.
SELECT * FROM keyed_lines WHERE document_id IN (SELECT document_id FROM orders_in_hand)
