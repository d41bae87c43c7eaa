SELECT id, code, category FROM master_item WHERE lower(rtrim(category, ' ')) IN ('matt', 'base')
