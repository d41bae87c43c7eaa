WITH days AS (
    SELECT fetched_at::DATE AS report_date, row_number() OVER (ORDER BY report_date) AS day_no
    FROM valid_payloads WHERE resource = 'report' GROUP BY report_date
), listed AS (
    SELECT DISTINCT day_no, order_key
    FROM report_references JOIN days ON report_date = fetched_at::DATE
), entries AS (
    SELECT *, day_no > min(day_no) OVER (PARTITION BY order_key) AS again
    FROM (SELECT * FROM listed EXCEPT SELECT day_no + 1, order_key FROM listed)
), exits AS (
    SELECT *, order_key IN (SELECT number_key FROM document_index) AS is_stored
    FROM (SELECT day_no + 1 AS day_no, order_key FROM listed EXCEPT SELECT * FROM listed)
)
SELECT report_date,
       (SELECT count(*) FROM listed x WHERE x.day_no = days.day_no) AS open_orders,
       (SELECT count(*) FROM entries x WHERE x.day_no = days.day_no) AS entered,
       (SELECT count(*) FROM entries x WHERE x.day_no = days.day_no AND again) AS returned,
       (SELECT count(*) FROM exits x WHERE x.day_no = days.day_no) AS departed,
       (SELECT count(*) FROM exits x WHERE x.day_no = days.day_no AND NOT is_stored)
           AS departed_unstored
FROM days
