-- uses: int_order_reviews_dedup
SELECT * FROM int_order_reviews_dedup
