-- The elements of each body's array of lines.
SELECT resource, seq, array_name, (generate_subscripts(elements, 1) - 1)::INT AS pos,
       unnest(elements) AS line
FROM (SELECT *, json_extract(lines, '$[*]') AS elements FROM payload_roots)
