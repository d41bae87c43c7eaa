-- The distinct links from products to components in the current recipes.
SELECT DISTINCT product_key, component_key
FROM recipe_payload_lines
WHERE is_current AND component_key IS NOT NULL
