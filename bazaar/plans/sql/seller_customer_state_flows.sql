-- uses: fct_order_items, stg_sellers, stg_customers
SELECT s.seller_state, c.customer_state, count(*) AS item_count,
       count(DISTINCT f.order_id) AS order_count,
       CAST(sum(f.item_total_value) AS DECIMAL(21,2)) AS value
FROM fct_order_items f
LEFT JOIN stg_sellers s ON s.seller_id = f.seller_id
LEFT JOIN stg_customers c ON c.customer_id = f.customer_id
GROUP BY 1, 2
