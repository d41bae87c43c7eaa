-- Each successful response with the reason it is invalid, and whether it is its key's latest.
SELECT r.*,
       CASE
           WHEN request_key IS NULL AND resource <> 'report' THEN 'no_key'
           WHEN doc IS NULL THEN 'malformed'
           WHEN json_type(root) IS DISTINCT FROM 'OBJECT'
               OR json_type(lines) NOT IN ('ARRAY', 'NULL')
               OR NOT list_has_all(['OBJECT'], json_type(lines, '$[*]')) THEN 'bad_shape'
           WHEN unreadable THEN 'bad_value'
           WHEN too_long OR (resource = 'order' AND length(call_key) > 15) THEN 'too_long'
           WHEN resource = 'job' AND lower(rtrim(root ->> 'job_no', ' ')) IS DISTINCT FROM call_key
               THEN 'wrong_job'
           WHEN resource = 'recipe' AND try_cast(root ->> 'recipe_yield' AS DECIMAL(19, 3)) = 0
               THEN 'zero_yield'
       END AS reason,
       row_number() OVER (PARTITION BY resource, call_key ORDER BY fetched_at DESC, seq DESC) = 1
           AS is_current
FROM payload_roots r
LEFT JOIN field_faults USING (resource, seq)
