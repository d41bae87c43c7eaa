SELECT * FROM (
    SELECT unnest([
               if(code IS NULL, 'null_code', NULL),
               if(count(code) OVER (PARTITION BY lower(rtrim(code, ' '))) > 1,
                  'repeated_code', NULL)
           ]) AS rule_name, id AS row_id, 'master_item' AS table_name
    FROM master_item
    UNION ALL
    SELECT unnest([
               if(doc_number IS NULL, 'null_number', NULL),
               if(count(number_key) OVER (PARTITION BY number_key) > 1, 'repeated_number', NULL),
               if(outputs IS NULL, 'no_lines', NULL),
               if(type_key = 'workorder' AND outputs <> 1, 'output_count', NULL)
           ]), id, 'document_header'
    FROM keyed_headers
    LEFT JOIN (
        SELECT document_id, count(*) FILTER (line_type_key = 'output') AS outputs
        FROM keyed_lines GROUP BY ALL
    ) ON document_id = id
    UNION ALL
    SELECT unnest([
               if(document_id IN (SELECT id FROM document_header), NULL, 'no_header'),
               if(item_id IN (SELECT id FROM master_item), NULL, 'no_item'),
               if(line_no IS NULL, 'bad_line_number', NULL),
               if(document_id IS NOT NULL
                      AND count(line_no) OVER (PARTITION BY document_id, line_no) > 1,
                  'repeated_line', NULL),
               if(action_qty > 0 AND action_qty > qty, 'over_worked', NULL)
           ]), id, 'document_detail'
    FROM keyed_lines
)
WHERE rule_name IS NOT NULL
