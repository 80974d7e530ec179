-- uses: fct_order_items
SELECT CAST(row_number() OVER (ORDER BY gmv DESC NULLS LAST, seller_id ASC NULLS LAST) AS INTEGER)
         AS rank, seller_id, gmv, item_count, order_count
FROM (SELECT seller_id, CAST(sum(item_total_value) AS DECIMAL(21,2)) AS gmv, count(*) AS item_count,
             count(DISTINCT order_id) AS order_count
      FROM fct_order_items
      WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
      GROUP BY 1) s
ORDER BY gmv DESC NULLS LAST, seller_id ASC NULLS LAST
LIMIT 10
