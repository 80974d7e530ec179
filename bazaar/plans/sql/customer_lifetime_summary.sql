-- uses: fct_orders
SELECT customer_unique_id, count(*) AS order_count, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase, CAST(sum(gmv) AS DECIMAL(31,2)) AS total_gmv,
       count(DISTINCT customer_state) AS distinct_states
FROM fct_orders WHERE customer_unique_id IS NOT NULL GROUP BY 1
