SELECT table_name, column_name, raw_value, count(*) AS row_count FROM (
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS raw_value FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND NOT (regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, order_approved_at AS raw_value FROM raw_orders WHERE order_approved_at IS NOT NULL AND order_approved_at <> '' AND NOT (regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(order_approved_at AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, order_delivered_carrier_date AS raw_value FROM raw_orders WHERE order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date <> '' AND NOT (regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, order_delivered_customer_date AS raw_value FROM raw_orders WHERE order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <> '' AND NOT (regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(order_delivered_customer_date AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, order_estimated_delivery_date AS raw_value FROM raw_orders WHERE order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND NOT (regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, order_item_id AS raw_value FROM raw_order_items WHERE order_item_id IS NOT NULL AND NOT (regexp_full_match(order_item_id, '[+-]?[0-9]+') AND TRY_CAST(order_item_id AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, shipping_limit_date AS raw_value FROM raw_order_items WHERE shipping_limit_date IS NOT NULL AND shipping_limit_date <> '' AND NOT (regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(shipping_limit_date AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, price AS raw_value FROM raw_order_items WHERE price IS NOT NULL AND NOT (regexp_full_match(price, '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') AND TRY_CAST(price AS DECIMAL(10,2)) IS NOT NULL)
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, freight_value AS raw_value FROM raw_order_items WHERE freight_value IS NOT NULL AND NOT (regexp_full_match(freight_value, '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') AND TRY_CAST(freight_value AS DECIMAL(10,2)) IS NOT NULL)
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_sequential' AS column_name, payment_sequential AS raw_value FROM raw_order_payments WHERE payment_sequential IS NOT NULL AND NOT (regexp_full_match(payment_sequential, '[+-]?[0-9]+') AND TRY_CAST(payment_sequential AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_installments' AS column_name, payment_installments AS raw_value FROM raw_order_payments WHERE payment_installments IS NOT NULL AND NOT (regexp_full_match(payment_installments, '[+-]?[0-9]+') AND TRY_CAST(payment_installments AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_value' AS column_name, payment_value AS raw_value FROM raw_order_payments WHERE payment_value IS NOT NULL AND NOT (regexp_full_match(payment_value, '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})') AND TRY_CAST(payment_value AS DECIMAL(10,2)) IS NOT NULL)
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_score' AS column_name, review_score AS raw_value FROM raw_order_reviews WHERE review_score IS NOT NULL AND NOT (regexp_full_match(review_score, '[+-]?[0-9]+') AND TRY_CAST(review_score AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_creation_date' AS column_name, review_creation_date AS raw_value FROM raw_order_reviews WHERE review_creation_date IS NOT NULL AND review_creation_date <> '' AND NOT (regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(review_creation_date AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, review_answer_timestamp AS raw_value FROM raw_order_reviews WHERE review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '' AND NOT (regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(review_answer_timestamp AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, product_weight_g AS raw_value FROM raw_products WHERE product_weight_g IS NOT NULL AND product_weight_g <> '' AND NOT (regexp_full_match(product_weight_g, '[+-]?[0-9]+') AND TRY_CAST(product_weight_g AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, product_length_cm AS raw_value FROM raw_products WHERE product_length_cm IS NOT NULL AND product_length_cm <> '' AND NOT (regexp_full_match(product_length_cm, '[+-]?[0-9]+') AND TRY_CAST(product_length_cm AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, product_height_cm AS raw_value FROM raw_products WHERE product_height_cm IS NOT NULL AND product_height_cm <> '' AND NOT (regexp_full_match(product_height_cm, '[+-]?[0-9]+') AND TRY_CAST(product_height_cm AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, product_width_cm AS raw_value FROM raw_products WHERE product_width_cm IS NOT NULL AND product_width_cm <> '' AND NOT (regexp_full_match(product_width_cm, '[+-]?[0-9]+') AND TRY_CAST(product_width_cm AS INTEGER) IS NOT NULL)
) f GROUP BY 1, 2, 3
