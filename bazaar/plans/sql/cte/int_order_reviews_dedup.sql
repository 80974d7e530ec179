-- uses: stg_order_reviews
int_order_reviews_dedup AS (
  SELECT order_id, review_id, review_score, review_creation_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY review_creation_date DESC NULLS LAST,
                                          review_id ASC) AS rn
    FROM stg_order_reviews) t
  WHERE rn = 1
)
