-- uses: fct_orders
SELECT m.year_month, count(*) AS buyers,
       count(*) FILTER (WHERE f.first_month < m.year_month) AS repeat_buyers,
       CAST(CAST((2 * 10000 * count(*) FILTER (WHERE f.first_month < m.year_month) + count(*))
                 // (2 * count(*)) AS DOUBLE) / 10000 AS DECIMAL(10,4)) AS repeat_rate
FROM (SELECT DISTINCT customer_unique_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month
      FROM fct_orders
      WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL) m
JOIN (SELECT customer_unique_id, min(strftime(order_purchase_timestamp, '%Y-%m')) AS first_month
      FROM fct_orders
      WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      GROUP BY 1) f ON f.customer_unique_id = m.customer_unique_id
GROUP BY 1
