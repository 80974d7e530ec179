-- uses: stg_orders
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, order_status,
       count(*) AS order_count
FROM stg_orders GROUP BY 1, 2
