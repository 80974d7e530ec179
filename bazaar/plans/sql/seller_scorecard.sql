-- uses: fct_order_items, fct_orders
WITH live AS (SELECT * FROM fct_order_items
              WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
     per_item AS (SELECT seller_id, count(DISTINCT order_id) AS order_count, count(*) AS item_count,
                         CAST(sum(item_total_value) AS DECIMAL(21,2)) AS gmv
                  FROM live GROUP BY seller_id),
     per_order AS (SELECT p.seller_id,
                          count(*) FILTER (WHERE o.is_late_delivery IS NOT NULL) AS delivered,
                          count(*) FILTER (WHERE o.is_late_delivery) AS late,
                          avg(CAST(o.review_score AS DOUBLE)) AS avg_review_score
                   FROM (SELECT DISTINCT seller_id, order_id FROM live) p
                   LEFT JOIN fct_orders o ON o.order_id = p.order_id
                   GROUP BY p.seller_id)
SELECT i.seller_id, i.order_count, i.item_count, i.gmv,
       CASE WHEN coalesce(r.delivered, 0) = 0 THEN NULL
            ELSE CAST(CAST((2 * 10000 * r.late + r.delivered) // (2 * r.delivered) AS DOUBLE) / 10000
                      AS DECIMAL(10,4)) END AS late_rate,
       r.avg_review_score
FROM per_item i LEFT JOIN per_order r ON r.seller_id IS NOT DISTINCT FROM i.seller_id
