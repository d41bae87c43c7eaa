-- Whether a body has a declared field that is unreadable or too long.
SELECT resource, seq,
       bool_or(value_type IN ('OBJECT', 'ARRAY') OR CASE kind
           WHEN 'int' THEN NOT regexp_full_match(text, '-?\d+') OR try_cast(text AS INT) IS NULL
           WHEN 'dec(18,5)' THEN try_cast(text AS DECIMAL(18, 5)) IS NULL
           WHEN 'dec(19,5)' THEN try_cast(text AS DECIMAL(19, 5)) IS NULL
           WHEN 'dec(19,3)' THEN try_cast(text AS DECIMAL(19, 3)) IS NULL
           WHEN 'flag' THEN text NOT IN ('true', 'false', '1', '0')
           WHEN 'date' THEN text <> '' AND try_strptime(left(text, 10), '%Y-%m-%d') IS NULL
           WHEN 'time' THEN text <> '' AND (
               NOT regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
               OR try_cast(text AS TIMESTAMP) IS NULL)
       END) AS unreadable,
       bool_or(length(rtrim(text, ' ')) > width) AS too_long
FROM payload_fields
JOIN declared_fields USING (resource, field_path)
WHERE value_type <> 'NULL' AND kind <> 'lines'
GROUP BY resource, seq
