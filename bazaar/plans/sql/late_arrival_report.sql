SELECT CAST(date_diff('day', CAST(substr(NULLIF(order_purchase_timestamp, ''), 1, 10) AS DATE),
                      CAST(ingestion_date AS DATE)) AS INTEGER) AS days_late,
       count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders
FROM raw_orders GROUP BY 1
