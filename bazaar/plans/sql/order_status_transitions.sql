WITH st AS (SELECT DISTINCT order_id, ingestion_date, order_status FROM raw_orders),
     k AS (SELECT order_id, ingestion_date,
                  dense_rank() OVER (PARTITION BY order_id ORDER BY ingestion_date) AS k
           FROM (SELECT DISTINCT order_id, ingestion_date FROM raw_orders) x),
     s AS (SELECT st.*, k.k FROM st JOIN k USING (order_id, ingestion_date))
SELECT a.order_status AS from_status, b.order_status AS to_status, count(*) AS transitions,
       count(DISTINCT a.order_id) AS orders
FROM s a JOIN s b ON a.order_id = b.order_id AND b.k = a.k + 1
WHERE a.order_status IS DISTINCT FROM b.order_status
GROUP BY 1, 2
