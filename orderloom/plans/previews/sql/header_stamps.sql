SELECT id, h.audit_date AS old_date, h.audit_user AS old_user, u.audit_date, u.audit_user
FROM document_header h
JOIN order_headers_after_update u USING (id)
