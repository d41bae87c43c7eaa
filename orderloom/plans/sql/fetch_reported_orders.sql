SELECT order_key, seq, http_status, body, coalesce(attempts, 0) AS attempts,
       if(http_status = 200, 'ok', 'failed') AS route
FROM distinct_reported_orders
LEFT JOIN latest_answers ON resource = 'order' AND call_key = order_key
