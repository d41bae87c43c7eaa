-- How each resource is called.
SELECT * FROM (VALUES
    ('report', 'GET', '/Report/Open%20Orders'),
    ('order', 'GET', '/Sales%20Order/'),
    ('item', 'GET', '/Stock%20Item/'),
    ('job_put', 'PUT', '/Job/'),
    ('job', 'GET', '/Job/'),
    ('recipe', 'GET', '/Stock%20Recipe/')
) AS endpoints (resource, http_method, prefix)
