SELECT resource, fetched_at::DATE AS fetch_date, count(*) AS calls, sum(copies)::BIGINT AS copies,
       count(*) FILTER (http_status = 200) AS successful,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
       calls - successful - timeouts - client_errors - server_errors AS other_failures,
       count(DISTINCT call_key) AS distinct_keys, max(length(body))::INT AS max_body_chars
FROM responses
GROUP BY resource, fetch_date
