-- Every pair of codes joined by a chain of one or more links.
WITH RECURSIVE reach AS (
    SELECT product_key, component_key FROM recipe_links
    UNION
    SELECT r.product_key, l.component_key
    FROM reach r
    JOIN recipe_links l ON l.product_key = r.component_key
)
SELECT * FROM reach
