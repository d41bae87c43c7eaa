SELECT h.id AS document_id, doc_number, trading_partner_code, due_date, count(l.id) AS line_count,
       coalesce(sum(qty), 0) AS ordered_qty,
       coalesce(sum(least(greatest(coalesce(action_qty, 0), 0), qty)), 0) AS worked_qty,
       CASE WHEN line_count = 0 THEN 'empty' WHEN worked_qty = 0 THEN 'not_started'
            WHEN worked_qty = ordered_qty THEN 'done' ELSE 'started' END AS progress,
       if(due_date > DATE '2025-03-01', 0, DATE '2025-03-01' - due_date)::INT AS days_overdue
FROM keyed_headers h
LEFT JOIN document_detail l ON l.document_id = h.id AND l.qty > 0
WHERE type_key = 'order' AND status_key = 'released'
GROUP BY h.id, doc_number, trading_partner_code, due_date
