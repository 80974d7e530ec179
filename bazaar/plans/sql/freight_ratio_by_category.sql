-- uses: stg_order_items
SELECT product_category, item_count, total_price, total_freight,
       CASE WHEN total_price IS NULL OR total_price = 0 THEN NULL
            ELSE CAST((CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                      * CAST((2 * 10000 * abs(a) + abs(b)) // (2 * abs(b)) AS DOUBLE) / 10000
                      AS DECIMAL(10,4)) END AS freight_ratio
FROM (
  SELECT product_category, count(*) AS item_count,
         CAST(sum(price) AS DECIMAL(20,2)) AS total_price,
         CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
         CAST(sum(freight_value) * 100 AS HUGEINT) AS a, CAST(sum(price) * 100 AS HUGEINT) AS b
  FROM stg_order_items i
  LEFT JOIN (
    SELECT product_id, coalesce(t.product_category_name_english, p.product_category_name)
             AS product_category
    FROM (SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY ingestion_date DESC, product_category_name ASC NULLS LAST,
                     product_name_lenght ASC NULLS LAST, product_description_lenght ASC NULLS LAST,
                     product_photos_qty ASC NULLS LAST, product_weight_g ASC NULLS LAST,
                     product_length_cm ASC NULLS LAST, product_height_cm ASC NULLS LAST,
                     product_width_cm ASC NULLS LAST) AS rn
          FROM raw_products) p
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE rn = 1) d ON d.product_id = i.product_id
  GROUP BY 1
) s
