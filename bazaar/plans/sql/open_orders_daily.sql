-- uses: stg_orders
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(order_purchase_timestamp) AS DATE),
                                     CAST(max(order_purchase_timestamp) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date_day
  FROM stg_orders),
live AS (
  SELECT order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered,
         order_estimated_delivery_date AS promised
  FROM stg_orders
  WHERE order_status NOT IN ('canceled', 'unavailable')
    AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL))
SELECT date_day, count(bought) AS open_orders, count(*) FILTER (promised < date_day + 1) AS overdue_orders
FROM days LEFT JOIN live ON bought < date_day + 1 AND (delivered IS NULL OR delivered >= date_day + 1)
GROUP BY 1
