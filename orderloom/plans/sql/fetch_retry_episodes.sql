SELECT resource, first(seq ORDER BY fetched_at, seq) AS first_seq, call_key,
       min(fetched_at) AS started_at, count(*) FILTER (failed) AS failures,
       last(http_status ORDER BY fetched_at, seq) FILTER (failed) AS last_status,
       min(fetched_at) FILTER (NOT failed) AS recovered_at,
       date_sub('second', started_at, recovered_at) AS recovery_seconds
FROM (
    SELECT *, coalesce(http_status, 0) <> 200 AS failed,
           count(*) FILTER (http_status = 200) OVER (
               PARTITION BY resource, call_key ORDER BY fetched_at, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes_before
    FROM responses
    WHERE resource <> 'report' AND call_key IS NOT NULL
)
GROUP BY resource, call_key, successes_before
HAVING failures > 0
