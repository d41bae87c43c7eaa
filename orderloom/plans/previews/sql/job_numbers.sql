SELECT id AS line_id, doc_number, line_number, job_no FROM stored_order_lines
