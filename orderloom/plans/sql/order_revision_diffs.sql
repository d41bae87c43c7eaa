WITH steps AS (
    SELECT call_key, seq,
           lag(seq) OVER (PARTITION BY call_key ORDER BY fetched_at, seq) AS previous_seq
    FROM order_payloads
    QUALIFY previous_seq IS NOT NULL
), lines AS (
    SELECT seq AS version, line_no, item_key, lower(rtrim(warehouse, ' ')) AS warehouse_key, ordered
    FROM order_payload_lines
    WHERE line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq, line_no ORDER BY pos DESC) = 1
)
SELECT seq, line_no, call_key AS order_key, previous_seq,
       if(o.version IS NULL, 'added', if(n.version IS NULL, 'removed', 'changed'))
           AS change_type,
       o.item_key AS old_item_key, n.item_key AS new_item_key,
       o.warehouse_key AS old_warehouse_key, n.warehouse_key AS new_warehouse_key,
       o.ordered AS old_ordered, n.ordered AS new_ordered
FROM (SELECT * FROM steps JOIN lines ON version = previous_seq) o
FULL JOIN (SELECT * FROM steps JOIN lines ON version = seq) n
    USING (call_key, seq, previous_seq, line_no)
WHERE change_type <> 'changed' OR o.item_key IS DISTINCT FROM n.item_key
   OR o.warehouse_key IS DISTINCT FROM n.warehouse_key OR o.ordered IS DISTINCT FROM n.ordered
