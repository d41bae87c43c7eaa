SELECT * FROM distinct_reported_orders
WHERE order_key NOT IN (SELECT number_key FROM document_index)
