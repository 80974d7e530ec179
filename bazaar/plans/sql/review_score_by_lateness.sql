-- uses: fct_orders
SELECT is_late_delivery, count(*) AS reviewed_orders, avg(CAST(review_score AS DOUBLE)) AS avg_score,
       count(*) FILTER (WHERE review_score IN (1, 2)) AS low_score_orders
FROM fct_orders WHERE review_score IS NOT NULL GROUP BY 1
