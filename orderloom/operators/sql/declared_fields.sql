-- The fields that the sync reads, their kind, and the width that text must fit, if any.
SELECT * FROM (VALUES
    ('report', 'rows.reference', 'text', NULL),
    ('order', 'customer_account_code', 'text', 30),
    ('order', 'customer_name', 'text', 100),
    ('order', 'customer_branch_code', 'text', NULL),
    ('order', 'document_date', 'date', NULL),
    ('order', 'status', 'text', NULL),
    ('order', 'warehouse_code', 'text', 4),
    ('order', 'due_date', 'date', NULL),
    ('order', 'order_lines', 'lines', NULL),
    ('order', 'order_lines.line_no', 'int', NULL),
    ('order', 'order_lines.warehouse', 'text', 4),
    ('order', 'order_lines.measure', 'text', 5),
    ('order', 'order_lines.stock_code', 'text', 25),
    ('order', 'order_lines.description', 'text', 60),
    ('order', 'order_lines.ordered', 'dec(18,5)', NULL),
    ('item', 'stock_code', 'text', NULL),
    ('item', 'stock_description', 'text', NULL),
    ('item', 'measure', 'text', NULL),
    ('item', 'active', 'text', NULL),
    ('item', 'stock_category', 'text', NULL),
    ('item', 'product_group', 'text', NULL),
    ('item', 'id', 'text', NULL),
    ('job', 'job_no', 'text', 30),
    ('job', 'job_description', 'text', 100),
    ('job', 'date_created', 'time', NULL),
    ('job', 'date_last_modified', 'time', NULL),
    ('job', 'active', 'flag', NULL),
    ('job', 'warehouse_code', 'text', NULL),
    ('job', 'stock_code', 'text', 25),
    ('job', 'quantity', 'dec(19,5)', NULL),
    ('job', 'delivery_details', 'text', NULL),
    ('recipe', 'recipe_yield', 'dec(19,3)', NULL),
    ('recipe', 'recipe_lines', 'lines', NULL),
    ('recipe', 'recipe_lines.stock_code', 'text', 25),
    ('recipe', 'recipe_lines.quantity_required', 'dec(19,3)', NULL)
) AS declared (resource, field_path, kind, width)
