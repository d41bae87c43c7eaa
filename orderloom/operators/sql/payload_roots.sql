-- Each successful body taken apart into its root object and its lines, as far as it has them.
SELECT resource, seq, request_key, call_key, fetched_at,
       CASE WHEN json_valid(body) THEN body::JSON END AS doc,
       CASE resource
           WHEN 'report' THEN
               CASE WHEN len(json_keys(doc)) = 1 AND json_type(doc, '$.*')[1] = 'ARRAY'
                    THEN json_object('rows', json_extract(doc, '$.*')[1]) END
           WHEN 'order' THEN json_extract(doc, '$.order')
           WHEN 'item' THEN json_extract(doc, '$.stockitem')
           WHEN 'job' THEN json_extract(doc, '$.job')
           WHEN 'recipe' THEN json_extract(doc, '$.stock_recipe')
       END AS root,
       CASE resource
           WHEN 'report' THEN 'rows'
           WHEN 'order' THEN 'order_lines'
           WHEN 'recipe' THEN 'recipe_lines'
       END AS array_name,
       json_extract(root, '$.' || array_name) AS lines
FROM responses
WHERE http_status = 200 AND resource <> 'job_put'
