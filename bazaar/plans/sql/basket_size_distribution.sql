-- uses: fct_orders
SELECT item_count, count(*) AS order_count, avg(CAST(gmv AS DOUBLE)) AS avg_gmv
FROM fct_orders GROUP BY 1
