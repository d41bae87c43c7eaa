WITH steps AS (
    SELECT product_key, seq, fetched_at, recipe_yield AS new_yield,
           lag(seq) OVER in_turn AS previous_seq, lag(recipe_yield) OVER in_turn AS old_yield
    FROM recipe_payloads
    WINDOW in_turn AS (PARTITION BY product_key ORDER BY fetched_at, seq)
    QUALIFY previous_seq IS NOT NULL
)
SELECT s.seq, component_key, s.product_key, s.fetched_at, old_yield, new_yield,
       sum(coalesce(quantity_required, 0)) FILTER (l.seq = s.previous_seq) AS old_quantity,
       sum(coalesce(quantity_required, 0)) FILTER (l.seq = s.seq) AS new_quantity,
       CASE WHEN old_quantity IS NULL THEN 'added' WHEN new_quantity IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type
FROM (SELECT *, unnest([previous_seq, seq]) AS version FROM steps) s
JOIN recipe_payload_lines l ON l.seq = s.version AND component_key IS NOT NULL
GROUP BY s.seq, component_key, s.product_key, s.fetched_at, old_yield, new_yield
HAVING old_quantity IS DISTINCT FROM new_quantity OR old_yield IS DISTINCT FROM new_yield
