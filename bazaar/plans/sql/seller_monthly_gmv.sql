-- uses: fct_order_items
SELECT seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, CAST(sum(item_total_value) AS DECIMAL(21,2)) AS gmv
FROM fct_order_items
WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
