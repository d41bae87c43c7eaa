SELECT product_key, pos, seq, recipe_yield, stock_code, quantity_required
FROM recipe_payload_lines
WHERE is_current
