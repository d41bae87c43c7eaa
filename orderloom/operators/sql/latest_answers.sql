-- Each key's latest response of any status, with the key's number of responses.
SELECT *, count(*) OVER (PARTITION BY resource, call_key) AS attempts
FROM responses
QUALIFY row_number() OVER (PARTITION BY resource, call_key ORDER BY fetched_at DESC, seq DESC) = 1
