-- Every field of every root object and line, declared or not.
SELECT resource, seq, prefix || unnest(json_keys(object)) AS field_path,
       unnest(json_type(object, '$.*')) AS value_type,
       unnest(json_extract_string(object, '$.*')) AS text
FROM (
    SELECT resource, seq, '' AS prefix, root AS object FROM payload_roots
    UNION ALL SELECT resource, seq, array_name || '.', line FROM payload_elements
)
WHERE json_type(object) = 'OBJECT'
