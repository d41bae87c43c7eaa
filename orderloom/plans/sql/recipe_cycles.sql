SELECT down.product_key AS item_key, min(down.component_key) AS group_key, count(*) AS group_size,
       item_key IN (SELECT product_key FROM recipe_links WHERE product_key = component_key)
           AS lists_itself
FROM recipe_reach down
JOIN recipe_reach up ON up.product_key = down.component_key AND up.component_key = down.product_key
GROUP BY item_key
