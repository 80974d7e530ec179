-- uses: fct_orders
WITH m AS (SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS mo
           FROM fct_orders
           WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
     c AS (SELECT customer_unique_id, min(mo) AS cohort FROM m GROUP BY 1),
     s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', c.cohort, m.mo) AS INTEGER) AS months_since,
       count(*) AS active_persons, s.cohort_size
FROM m JOIN c ON c.customer_unique_id = m.customer_unique_id JOIN s ON s.cohort = c.cohort
GROUP BY 1, 2, 4
