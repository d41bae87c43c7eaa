WITH marked AS (
    SELECT *,
           [stock_description, measure, stock_category, product_group, is_active::TEXT] AS tracked,
           tracked IS DISTINCT FROM
               lag(tracked) OVER (PARTITION BY item_key ORDER BY fetched_at, seq)
               AS starts
    FROM item_payloads
    WHERE item_key IS NOT NULL
), numbered AS (
    SELECT *,
           sum(starts::INT) OVER (PARTITION BY item_key ORDER BY fetched_at, seq)::INT AS version_no
    FROM marked
), versions AS (
    SELECT item_key, version_no, stock_description AS description, measure AS uom,
           stock_category AS category, product_group AS item_type, is_active,
           min(fetched_at) AS valid_from, count(*) AS responses
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY item_key ORDER BY version_no) AS valid_to
FROM versions
