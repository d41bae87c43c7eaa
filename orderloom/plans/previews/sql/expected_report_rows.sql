SELECT order_key AS call_key, count(*) AS report_rows FROM open_order_report GROUP BY ALL
