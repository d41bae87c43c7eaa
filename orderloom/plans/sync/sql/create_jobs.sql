-- Merging into an empty object drops the null fields.
SELECT *, json_merge_patch('{}', json_object('job', json_object(
              'job_no', job_no,
              'job_description', stock_code,
              'job_category', 'MAN',
              'customer_name', customer_name,
              'customer_branch_code', customer_branch_code,
              'customer_account_code', customer_account_code,
              'progress_date_3', progress_date_3,
              'invoice_method', 'Manufacture',
              'stock_code', stock_code,
              'warehouse_code', warehouse_code,
              'quantity', quantity,
              'active', true)))::VARCHAR AS body
FROM (
    SELECT left(concat(coalesce(d.doc_number, rtrim(request_key, ' ')), '_', line_number), 50)
               AS job_no,
           left(code, 50) AS stock_code,
           if(has_lines, left(customer_name, 50), NULL) AS customer_name,
           if(has_lines, customer_branch_code, NULL) AS customer_branch_code,
           if(has_lines, customer_account_code, NULL) AS customer_account_code,
           if(has_lines, o.due_date, d.due_date)::VARCHAR AS progress_date_3,
           left(from_location, 10) AS warehouse_code,
           try_cast(trunc(qty) AS INT) AS quantity
    FROM synced_order_lines
    JOIN synced_items USING (item)
    JOIN order_payloads o USING (call_key)
    LEFT JOIN document_index d ON d.number_key = call_key
    WHERE o.is_current AND category_key IN ('matt', 'base')
)
