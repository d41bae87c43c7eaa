-- Stored work orders take the four steps one by one. New ones get every line they should have.
WITH new_jobs AS (
    SELECT j.*, item_id
    FROM job_payloads j
    LEFT JOIN item_catalog ON item_key = product_key
    WHERE is_current AND call_key NOT IN (SELECT number_key FROM document_index)
      AND product_key IN (SELECT product_key FROM recipe_payloads WHERE is_current)
), of_new_jobs AS (
    SELECT call_key, '0' AS line_number, 'OUTPUT' AS line_type, item_id, quantity AS qty,
           warehouse_code AS to_location
    FROM new_jobs
    WHERE item_id IS NOT NULL
    UNION ALL BY NAME
    SELECT job_key AS call_key, 'INPUT' AS line_type, item_id, demand AS qty,
           warehouse_code AS from_location,
           (row_number() OVER (PARTITION BY job_key ORDER BY item_id, pos))::TEXT AS line_number
    FROM job_component_demand
    WHERE job_key IN (SELECT call_key FROM new_jobs)
      AND item_id IS NOT NULL AND component_key <> product_key
), of_stored_jobs AS (
    SELECT u.* REPLACE (r.to_location AS to_location)
    FROM work_lines_after_update u
    JOIN work_lines_after_relocation r USING (id)
    UNION ALL BY NAME SELECT * FROM output_lines_to_insert
    UNION ALL BY NAME SELECT * FROM input_lines_to_insert
)
SELECT call_key AS job_key, id AS stored_id, line_number, line_type, item_id, qty, action_qty, uom,
       from_location, to_location, audit_date, audit_user
FROM (
    SELECT l.*, j.call_key FROM of_stored_jobs l JOIN jobs_in_hand j USING (document_id)
    UNION ALL BY NAME
    SELECT *, 0 AS action_qty, TIMESTAMP '2025-03-01' AS audit_date, 'INTEGRATION' AS audit_user
    FROM of_new_jobs
)
