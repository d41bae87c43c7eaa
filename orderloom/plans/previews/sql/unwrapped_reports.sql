SELECT * FROM report_references
