SELECT job_key, pos, seq AS recipe_seq, component_key,
       ((sign(exact) * (((abs(exact) + 500000000000000000) // 1000000000000000000 + 5) // 10))
           ::DECIMAL(19, 0) * 0.00001)::DECIMAL(19, 5) AS demand
FROM (
    SELECT *, per_unit * (quantity * 100000)::HUGEINT AS exact
    FROM (
        SELECT j.call_key AS job_key, j.quantity, r.seq
        FROM job_payloads j
        JOIN recipe_payloads r ON r.product_key = j.product_key AND r.fetched_at <= j.date_created
        WHERE j.is_current
        QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY r.fetched_at DESC, r.seq DESC) = 1
    )
    JOIN recipe_payload_lines USING (seq)
)
