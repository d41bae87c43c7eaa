SELECT resource, window_start, count(*) AS calls,
       count(*) FILTER (coalesce(http_status, 0) <> 200) AS failures,
       count(*) FILTER (http_status IS NULL) AS timeouts
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM responses
    WHERE resource <> 'report'
)
GROUP BY ALL
HAVING failures >= 3 AND failures >= calls / 2
