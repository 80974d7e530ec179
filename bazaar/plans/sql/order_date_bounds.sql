-- uses: stg_orders
SELECT CAST(min(order_purchase_timestamp) AS DATE) AS start_date,
       CAST(max(order_purchase_timestamp) AS DATE) AS end_date
FROM stg_orders
