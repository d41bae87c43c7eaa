SELECT * EXCLUDE (create_date), row_number() OVER queue AS queue_position,
       sum(outstanding_qty) OVER queue AS cumulative_qty
FROM (
    SELECT l.id AS line_id, h.id AS work_order_id, item_id, create_date,
           coalesce(lower(rtrim(from_location, ' ')), '') AS warehouse_key,
           (qty - coalesce(action_qty, 0))::DECIMAL(38, 5) AS outstanding_qty
    FROM keyed_lines l
    JOIN keyed_headers h ON h.id = l.document_id
    WHERE line_type_key = 'input' AND item_id IS NOT NULL AND type_key = 'workorder'
      AND status_key = 'released' AND outstanding_qty > 0
)
WINDOW queue AS (PARTITION BY item_id, warehouse_key ORDER BY create_date NULLS LAST, line_id)
