SELECT * EXCLUDE (line_no, line_type_key) REPLACE (
           if(item_id IS NULL, multiple_entries,
              count(*) OVER (PARTITION BY document_id, item_id) > 1)
               AS multiple_entries)
FROM order_lines_in_hand
