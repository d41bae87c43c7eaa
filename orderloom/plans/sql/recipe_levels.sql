WITH RECURSIVE codes AS (
    SELECT product_key AS item_key FROM recipe_payloads WHERE is_current
    UNION SELECT component_key FROM recipe_links
), looped AS (
    SELECT component_key FROM recipe_reach WHERE product_key IN (SELECT item_key FROM recipe_cycles)
), chains AS (
    SELECT item_key, 0 AS links FROM codes WHERE item_key NOT IN (SELECT * FROM looped)
    UNION
    SELECT component_key, links + 1
    FROM chains
    JOIN recipe_links ON product_key = item_key
    WHERE component_key NOT IN (SELECT * FROM looped)
)
SELECT item_key,
       (SELECT max(links) FROM chains WHERE chains.item_key = codes.item_key) AS plan_level,
       (SELECT count(*) FROM recipe_links WHERE component_key = item_key) AS used_by,
       (SELECT count(*) FROM recipe_links WHERE product_key = item_key) AS components
FROM codes
