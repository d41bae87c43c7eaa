WITH calls AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS slot,
           coalesce(http_status BETWEEN 500 AND 599, true) AS down
    FROM responses
), bad_slots AS (
    SELECT slot, slot - INTERVAL 10 MINUTE * row_number() OVER (ORDER BY slot) AS outage
    FROM calls
    GROUP BY slot
    HAVING count(*) FILTER (down) >= 2 AND count(*) FILTER (down) > count(*) / 2
)
SELECT min(slot) AS outage_start, max(slot) + INTERVAL 10 MINUTE AS outage_end, count(*) AS calls,
       count(*) FILTER (down) AS down_calls,
       count(DISTINCT resource || ' ' || call_key) FILTER (down) AS keys_hit
FROM calls
JOIN bad_slots USING (slot)
GROUP BY outage
