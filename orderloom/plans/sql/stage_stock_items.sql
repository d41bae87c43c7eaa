SELECT seq, call_key, fetched_at, stock_code, stock_description, measure, is_active, stock_category,
       product_group, id AS erp_identification, coalesce(item_key = call_key, false) AS code_matches
FROM item_payloads
