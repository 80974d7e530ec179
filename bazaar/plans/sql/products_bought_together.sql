-- uses: fct_order_items
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM fct_order_items
  WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
