WITH d AS (SELECT * FROM raw_orders WHERE substr(order_purchase_timestamp, 1, 10) = '2017-11-24')
SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys FROM d
UNION ALL
SELECT 'raw_order_items', count(*), count(DISTINCT order_id) FROM raw_order_items
WHERE order_id IN (SELECT order_id FROM d)
UNION ALL
SELECT 'raw_order_payments', count(*), count(DISTINCT order_id) FROM raw_order_payments
WHERE order_id IN (SELECT order_id FROM d)
UNION ALL
SELECT 'raw_order_reviews', count(*), count(DISTINCT order_id) FROM raw_order_reviews
WHERE order_id IN (SELECT order_id FROM d)
UNION ALL
SELECT 'raw_customers', count(*), count(DISTINCT customer_id) FROM raw_customers
WHERE customer_id IN (SELECT customer_id FROM d)
