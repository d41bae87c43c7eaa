SELECT k.item_key AS call_key, seq, http_status, body, coalesce(attempts, 0) AS attempts,
       if(http_status = 200, 'ok', 'failed') AS route
FROM (SELECT DISTINCT item_key FROM order_payload_lines WHERE is_current AND item_key IS NOT NULL) k
LEFT JOIN latest_answers a ON a.resource = 'item' AND a.call_key = k.item_key
