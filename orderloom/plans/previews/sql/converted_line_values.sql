SELECT id AS line_id, line_number, line_no, qty, try_cast(trunc(qty) AS INT) AS job_quantity,
       due_date::VARCHAR AS job_due_date
FROM stored_order_lines
