-- Every row of every valid report page that names an order.
SELECT seq, pos, fetched_at, json_keys(doc)[1] AS wrapper_name,
       left(line ->> 'reference', 50) AS reference, lower(rtrim(reference, ' ')) AS order_key
FROM valid_payloads
JOIN payload_elements USING (resource, seq)
WHERE resource = 'report' AND reference IS NOT NULL
