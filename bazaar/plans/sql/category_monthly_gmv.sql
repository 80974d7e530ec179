-- uses: fct_order_items, dim_products
SELECT d.product_category, strftime(f.order_purchase_timestamp, '%Y-%m') AS year_month,
       count(*) AS item_count, count(DISTINCT f.order_id) AS order_count,
       CAST(sum(f.item_total_value) AS DECIMAL(21,2)) AS gmv
FROM fct_order_items f LEFT JOIN dim_products d ON d.product_id = f.product_id
WHERE f.order_status IS NOT NULL AND f.order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
