-- uses: fct_orders
SELECT customer_state, count(*) AS delivered_orders, avg(CAST(delivery_days AS DOUBLE)) AS avg_days,
       min(delivery_days) AS min_days, max(delivery_days) AS max_days,
       count(*) FILTER (WHERE is_late_delivery) AS late_orders
FROM fct_orders WHERE delivery_days IS NOT NULL GROUP BY 1
