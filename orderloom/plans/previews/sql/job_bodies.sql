-- Merging into an empty object drops the null fields.
SELECT left(concat(doc_number, '_', line_number), 50) AS job_no,
       json_merge_patch('{}', json_object('job', json_object(
           'job_no', job_no,
           'job_description', left(code, 50),
           'job_category', 'MAN',
           'customer_name', left(customer_name, 50),
           'customer_branch_code', customer_branch_code,
           'customer_account_code', customer_account_code,
           'progress_date_3', due_date::VARCHAR,
           'invoice_method', 'Manufacture',
           'stock_code', left(code, 50),
           'warehouse_code', left(from_location, 10),
           'quantity', try_cast(trunc(qty) AS INT),
           'active', true)))::VARCHAR AS body
FROM stored_job_candidates
