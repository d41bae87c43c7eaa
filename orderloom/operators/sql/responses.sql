-- Every response once, with the number of its extra copies.
SELECT resource, seq, request_key, lower(rtrim(request_key, ' ')) AS call_key, http_status, body,
       fetched_at, count(*) - 1 AS copies
FROM (
    SELECT 'report' AS resource, * FROM report_responses
    UNION ALL SELECT 'order', * FROM order_responses
    UNION ALL SELECT 'item', * FROM item_responses
    UNION ALL SELECT 'job_put', * FROM job_acks
    UNION ALL SELECT 'job', * FROM job_responses
    UNION ALL SELECT 'recipe', * FROM recipe_responses
)
GROUP BY ALL
