-- uses: stg_order_reviews
SELECT review_score, count(*) AS review_count,
       avg((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0) AS avg_lag_hours,
       max((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0) AS max_lag_hours
FROM stg_order_reviews
WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY 1
