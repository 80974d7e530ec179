-- uses: stg_orders
SELECT order_status AS value, count(*) AS row_count FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN
  ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
GROUP BY 1
