SELECT l.* EXCLUDE (line_no, line_type_key) REPLACE (
           if(line_type_key = 'output' AND rtrim(line_number, ' ') = '0',
              j.warehouse_code, to_location)
               AS to_location)
FROM keyed_lines l
JOIN jobs_in_hand j USING (document_id)
