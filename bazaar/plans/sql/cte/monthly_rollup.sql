-- uses: fct_orders
monthly_rollup AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
         CAST(sum(gmv) AS DECIMAL(31,2)) AS gmv, count(*) AS order_count,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
         count(*) FILTER (WHERE is_late_delivery) AS late_orders
  FROM fct_orders GROUP BY 1
)
