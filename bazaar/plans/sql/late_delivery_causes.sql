-- uses: stg_orders, stg_order_items
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       CASE WHEN order_delivered_carrier_date > lim THEN 'seller'
            WHEN order_delivered_carrier_date <= lim THEN 'carrier' ELSE 'unknown' END AS cause,
       count(*) AS late_orders,
       avg(epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400 AS avg_days_late
FROM stg_orders
LEFT JOIN (SELECT order_id, min(shipping_limit_date) AS lim FROM stg_order_items GROUP BY 1) i USING (order_id)
WHERE order_delivered_customer_date > order_estimated_delivery_date
GROUP BY 1, 2
