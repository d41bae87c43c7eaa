SELECT product_key AS call_key, seq, pos, recipe_yield, stock_code, quantity_required
FROM recipe_payload_lines
