-- The resolved recipe lines of those jobs, marking each item's last.
SELECT j.document_id, n.*, c.item_uom,
       row_number() OVER (PARTITION BY j.document_id, n.item_id ORDER BY n.pos DESC) = 1 AS is_last
FROM job_component_demand n
JOIN jobs_in_hand j ON j.call_key = n.job_key
JOIN item_catalog c ON c.item_id = n.item_id
