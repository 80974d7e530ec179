WITH dates AS (
  SELECT last_day(CAST(ingestion_date AS DATE)) AS report_date FROM raw_orders
  UNION SELECT last_day(CAST(ingestion_date AS DATE)) FROM raw_order_items),
orders_then AS (
  SELECT * FROM dates JOIN raw_orders ON CAST(ingestion_date AS DATE) <= report_date
  QUALIFY row_number() OVER (
    PARTITION BY report_date, order_id
    ORDER BY ingestion_date DESC, customer_id NULLS LAST, order_status NULLS LAST, order_purchase_timestamp NULLS LAST) = 1),
items_then AS (
  SELECT * FROM dates JOIN raw_order_items ON CAST(ingestion_date AS DATE) <= report_date
  QUALIFY row_number() OVER (
    PARTITION BY report_date, order_id, order_item_id
    ORDER BY ingestion_date DESC, product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST,
             price NULLS LAST, freight_value NULLS LAST) = 1),
totals AS (
  SELECT report_date, order_id, sum(CAST(price AS DECIMAL(10,2))) + sum(CAST(freight_value AS DECIMAL(10,2))) AS total
  FROM items_then GROUP BY 1, 2),
months AS (
  SELECT strftime(CAST(NULLIF(order_purchase_timestamp, '') AS TIMESTAMP), '%Y-%m') AS year_month, report_date,
         sum(CASE WHEN order_status NOT IN ('canceled', 'unavailable') THEN coalesce(total, 0) ELSE 0 END) AS gmv,
         count(*) AS order_count
  FROM orders_then LEFT JOIN totals USING (report_date, order_id) GROUP BY 1, 2),
numbered AS (SELECT report_date, row_number() OVER (ORDER BY report_date) AS nth FROM dates)
SELECT m.year_month, m.report_date, CAST(m.gmv AS DECIMAL(31,2)) AS gmv, m.order_count,
       CAST(m.gmv - b.gmv AS DECIMAL(32,2)) AS gmv_change
FROM months m JOIN numbered n USING (report_date)
LEFT JOIN numbered p ON p.nth = n.nth - 1
LEFT JOIN months b ON b.report_date = p.report_date AND b.year_month IS NOT DISTINCT FROM m.year_month
