SELECT * FROM (
    SELECT l.id AS line_id,
           unnest([
               if(lower(rtrim(l.code, ' ')) IS DISTINCT FROM j.product_key, 'item', NULL),
               if(lower(rtrim(left(l.from_location, 10), ' '))
                      IS DISTINCT FROM lower(rtrim(j.warehouse_code, ' ')), 'warehouse', NULL),
               CASE WHEN j.quantity IS DISTINCT FROM trunc(l.qty) THEN 'quantity'
                    WHEN j.quantity <> l.qty THEN 'fraction_lost' END
           ]) AS finding,
           l.job_key, l.code, j.stock_code AS job_stock_code, l.from_location,
           j.warehouse_code AS job_warehouse, l.qty, j.quantity AS job_quantity
    FROM stored_order_lines l
    JOIN job_payloads j ON j.call_key = l.job_key
    WHERE l.manufactured AND j.is_current
)
WHERE finding IS NOT NULL
