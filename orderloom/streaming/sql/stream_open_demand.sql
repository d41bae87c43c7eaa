SELECT item_key, coalesce(lower(rtrim(from_location, ' ')), '') AS warehouse_key,
       sum(ordered) AS open_qty, count(*) AS open_lines, count(DISTINCT call_key) AS open_orders,
       min(due_date) AS next_due
FROM order_payload_lines
WHERE seq IN (SELECT last(seq ORDER BY fetched_at, seq) FROM order_payloads GROUP BY call_key)
  AND mapped_status = 'RELEASED' AND item_key IS NOT NULL AND ordered > 0
GROUP BY ALL
