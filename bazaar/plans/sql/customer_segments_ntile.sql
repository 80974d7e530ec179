-- uses: fct_orders
SELECT customer_unique_id, total_gmv, order_count,
       CAST(ntile(4) OVER (ORDER BY total_gmv DESC, customer_unique_id ASC) AS INTEGER) AS segment
FROM (SELECT customer_unique_id, CAST(sum(gmv) AS DECIMAL(31,2)) AS total_gmv, count(*) AS order_count
      FROM fct_orders WHERE customer_unique_id IS NOT NULL GROUP BY 1) p
