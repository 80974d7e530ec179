-- uses: fct_order_items, stg_sellers, fct_orders
SELECT seller_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE is_late_delivery) AS late_orders,
       CAST(CAST((2 * 10000 * count(*) FILTER (WHERE is_late_delivery) + count(*))
                 // (2 * count(*)) AS DOUBLE) / 10000 AS DECIMAL(10,4)) AS late_rate
FROM (SELECT DISTINCT f.order_id, s.seller_state FROM fct_order_items f
      LEFT JOIN stg_sellers s ON s.seller_id = f.seller_id) p
JOIN fct_orders o ON o.order_id = p.order_id
WHERE o.is_late_delivery IS NOT NULL
GROUP BY 1
