SELECT resource, if(resource = 'report', '', r.call_key) AS call_key, http_method,
       prefix || url_encode(rtrim(min(if(resource = 'report', '', request_key)), ' ')) AS path
FROM responses r
JOIN erp_endpoints USING (resource)
WHERE resource = 'report' OR request_key IS NOT NULL
GROUP BY 1, 2, 3, prefix
