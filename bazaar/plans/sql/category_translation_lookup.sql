SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, p.product_category_name) AS product_category_english
FROM raw_products p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
