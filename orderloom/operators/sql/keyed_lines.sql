-- The lines with their number as an int and their folded type.
SELECT *, lower(rtrim(line_type, ' ')) AS line_type_key,
       try_cast(regexp_extract(line_number, '^ *(-?\d{1,9}) *$', 1) AS INT) AS line_no
FROM document_detail
