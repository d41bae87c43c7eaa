-- The header that each folded number resolves to.
SELECT * FROM keyed_headers
WHERE number_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY number_key ORDER BY id) = 1
