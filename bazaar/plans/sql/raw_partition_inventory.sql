SELECT 'raw_orders' AS table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_first_key
FROM raw_orders GROUP BY ingestion_date
UNION ALL
SELECT 'raw_order_items' AS table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_first_key
FROM raw_order_items GROUP BY ingestion_date
UNION ALL
SELECT 'raw_order_payments' AS table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_first_key
FROM raw_order_payments GROUP BY ingestion_date
UNION ALL
SELECT 'raw_order_reviews' AS table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT review_id) AS distinct_first_key
FROM raw_order_reviews GROUP BY ingestion_date
UNION ALL
SELECT 'raw_customers' AS table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_first_key
FROM raw_customers GROUP BY ingestion_date
UNION ALL
SELECT 'raw_products' AS table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT product_id) AS distinct_first_key
FROM raw_products GROUP BY ingestion_date
UNION ALL
SELECT 'raw_sellers' AS table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT seller_id) AS distinct_first_key
FROM raw_sellers GROUP BY ingestion_date
UNION ALL
SELECT 'raw_geolocation' AS table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT geolocation_zip_code_prefix) AS distinct_first_key
FROM raw_geolocation GROUP BY ingestion_date
