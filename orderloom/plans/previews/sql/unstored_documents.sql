SELECT resource, call_key, seq
FROM valid_payloads
WHERE resource IN ('order', 'job') AND is_current
  AND call_key NOT IN (SELECT number_key FROM document_index)
