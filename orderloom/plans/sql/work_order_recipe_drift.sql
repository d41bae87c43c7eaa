WITH needed AS (
    SELECT job_key, item_id, coalesce(sum(demand), 0) AS qty FROM components_in_hand GROUP BY ALL
), stored AS (
    SELECT j.call_key AS job_key, l.item_id, coalesce(sum(qty), 0) AS qty,
           coalesce(sum(action_qty), 0) AS worked
    FROM keyed_lines l
    JOIN jobs_in_hand j USING (document_id)
    WHERE line_type_key = 'input' AND l.item_id IS NOT NULL
    GROUP BY ALL
)
SELECT job_key, item_id, coalesce(needed.qty, 0) AS demand, coalesce(stored.qty, 0) AS stored_qty,
       coalesce(worked, 0) AS worked_qty,
       CASE WHEN stored.qty IS NULL THEN 'missing' WHEN needed.qty IS NULL THEN 'dropped'
            WHEN demand < worked_qty THEN 'below_worked' ELSE 'qty_differs' END AS finding
FROM needed
FULL JOIN stored USING (job_key, item_id)
WHERE needed.qty IS DISTINCT FROM stored.qty
