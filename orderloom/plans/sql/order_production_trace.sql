SELECT o.id AS line_id, o.doc_number, o.due_date, o.qty AS ordered_qty, w.id AS work_order_id,
       w.status AS work_status,
       coalesce(sum(l.qty) FILTER (l.line_type_key = 'output' AND l.item_id = o.item_id), 0)
           AS planned_qty,
       coalesce(sum(l.action_qty) FILTER (l.line_type_key = 'output' AND l.item_id = o.item_id), 0)
           AS produced_qty,
       count(*) FILTER (l.line_type_key = 'input') AS input_lines,
       count(*) FILTER (l.line_type_key = 'input' AND l.action_qty >= l.qty) AS inputs_picked
FROM stored_order_lines o
LEFT JOIN document_index w ON w.number_key = o.job_key
LEFT JOIN keyed_lines l ON l.document_id = w.id
WHERE o.manufactured
GROUP BY ALL
