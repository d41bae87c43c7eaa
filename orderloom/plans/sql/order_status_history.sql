SELECT call_key AS order_key, (row_number() OVER in_turn)::INT AS period_no,
       mapped_status AS status,
       due_date, fetched_at AS valid_from, lead(fetched_at) OVER in_turn AS valid_to,
       (due_date - lag(due_date) OVER in_turn)::INT AS slip_days,
       coalesce(mapped_status = 'RELEASED' AND lag(mapped_status) OVER in_turn <> 'RELEASED', false)
           AS reopened
FROM (
    SELECT *, concat(mapped_status, due_date) AS tracked FROM order_payloads
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY call_key ORDER BY fetched_at, seq)
)
WINDOW in_turn AS (PARTITION BY call_key ORDER BY fetched_at, seq)
