-- uses: stg_order_items
int_order_items_agg AS (
  SELECT order_id, count(*) AS item_count,
         count(DISTINCT product_id) AS distinct_product_count,
         count(DISTINCT seller_id) AS distinct_seller_count,
         CAST(sum(price) AS DECIMAL(20,2)) AS total_item_price,
         CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight_value,
         CAST(sum(price) + sum(freight_value) AS DECIMAL(21,2)) AS total_order_value
  FROM stg_order_items GROUP BY order_id
)
