-- No shortest chain has more links than its component has dependents, which ends the recursion.
WITH RECURSIVE chains AS (
    SELECT component_key, component_key AS product_key, 0 AS depth, count(*) AS dependents
    FROM recipe_reach
    WHERE component_key IN (SELECT item_key FROM item_catalog WHERE NOT item_is_active)
    GROUP BY component_key
    UNION
    SELECT c.component_key, l.product_key, depth + 1, dependents
    FROM chains c
    JOIN recipe_links l ON l.component_key = c.product_key
    WHERE depth < dependents
)
SELECT component_key, product_key, min(depth) AS depth, coalesce(jobs, 0) AS active_jobs,
       coalesce(quantity, 0) AS job_quantity
FROM chains
LEFT JOIN (
    SELECT product_key, count(*) AS jobs, sum(quantity) AS quantity
    FROM job_payloads WHERE is_current AND active GROUP BY ALL
) USING (product_key)
WHERE component_key <> product_key
GROUP BY ALL
