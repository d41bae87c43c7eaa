-- The lines of the current orders after delete, insert and update.
WITH sent AS (
    SELECT p.*, item
    FROM order_payload_lines p
    LEFT JOIN synced_items ON code_key = item_key AND resolves
    WHERE is_current
), kept AS (
    SELECT o.call_key, l.*, item_id::TEXT AS item
    FROM keyed_lines l
    JOIN orders_in_hand o USING (document_id)
    WHERE id IN (SELECT id FROM order_lines_after_delete)
), with_inserts AS (
    SELECT * FROM kept
    UNION ALL BY NAME
    SELECT call_key, line_no::TEXT AS line_number, item, ordered AS qty, 0 AS action_qty,
           if(abs(line_no::BIGINT) < 1000000000, line_no, NULL) AS line_no,
           measure AS uom, line_comment, from_location,
           TIMESTAMP '2025-03-01' AS audit_date, 'INTEGRATION' AS audit_user
    FROM sent s
    WHERE item IS NOT NULL
      AND s.line_no NOT IN (SELECT k.line_no FROM kept k WHERE k.call_key = s.call_key)
)
SELECT l.call_key, l.id, l.line_number, l.action_qty, l.multiple_entries,
       coalesce(p.item, l.item) AS item,
       if(p.ordered >= 0, p.ordered, l.qty) AS qty,
       if(p.pos IS NULL, l.uom, p.measure) AS uom,
       if(p.pos IS NULL, l.line_comment, p.line_comment) AS line_comment,
       if(p.pos IS NULL, l.from_location, p.from_location) AS from_location,
       if(p.pos IS NULL, l.audit_date, TIMESTAMP '2025-03-01') AS audit_date,
       if(p.pos IS NULL, l.audit_user, 'INTEGRATION') AS audit_user
FROM with_inserts l
LEFT JOIN (
    SELECT * FROM sent WHERE item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call_key, line_no ORDER BY pos DESC) = 1
) p ON p.call_key = l.call_key AND p.line_no = if(l.action_qty <> 0, NULL, l.line_no)
