-- uses: fct_orders
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS order_count,
       CAST(sum(gmv) AS DECIMAL(31,2)) AS gmv
FROM fct_orders GROUP BY 1
