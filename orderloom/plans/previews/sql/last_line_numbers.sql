SELECT document_id, max(line_no) AS last_line_no FROM keyed_lines GROUP BY ALL
