SELECT resource, field_path,
       CASE WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(value_type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT seq) AS responses, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, kind IS NOT NULL AS declared
FROM payload_fields
JOIN payload_roots USING (resource, seq)
LEFT JOIN declared_fields USING (resource, field_path)
WHERE resource <> 'report'
GROUP BY ALL
