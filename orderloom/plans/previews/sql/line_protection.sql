SELECT id, action_qty, coalesce(action_qty = 0, false) AS deletable,
       coalesce(action_qty, 0) = 0 AS updatable
FROM document_detail
