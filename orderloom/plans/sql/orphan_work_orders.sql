SELECT w.id AS work_order_id, w.doc_number,
       CASE WHEN count(s.id) = 0 THEN 'no_order_line'
            WHEN count(*) FILTER (s.status_key = 'cancelled') = count(*) THEN 'order_cancelled'
            WHEN NOT bool_or(s.manufactured) THEN 'not_manufactured' END AS reason,
       (SELECT count(*) FROM keyed_lines l WHERE l.document_id = w.id AND l.line_type_key = 'input')
           AS input_lines,
       EXISTS (SELECT 1 FROM keyed_lines WHERE document_id = w.id AND action_qty > 0) AS started
FROM keyed_headers w
LEFT JOIN stored_order_lines s ON s.job_key = w.number_key
WHERE w.type_key = 'workorder' AND w.status_key = 'released' AND contains(w.doc_number, '_')
GROUP BY w.id, w.doc_number
HAVING reason IS NOT NULL
