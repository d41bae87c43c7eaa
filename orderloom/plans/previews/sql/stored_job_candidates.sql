SELECT o.call_key AS order_key, h.doc_number, h.due_date,
       if(has_lines, o.customer_name, NULL) AS customer_name,
       if(has_lines, o.customer_branch_code, NULL) AS customer_branch_code,
       if(has_lines, o.customer_account_code, NULL) AS customer_account_code,
       l.line_number, i.code, l.qty, l.from_location
FROM document_detail l
JOIN orders_in_hand o USING (document_id)
JOIN order_headers_after_update h ON h.id = document_id
JOIN made_to_order_items i ON i.id = l.item_id
