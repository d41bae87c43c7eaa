SELECT document_id, line_type, item_id, pos, line_number FROM input_lines_to_insert
UNION ALL SELECT document_id, line_type, item_id, NULL, line_number FROM output_lines_to_insert
