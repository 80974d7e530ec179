-- uses: stg_order_reviews
WITH reviews AS (
  SELECT review_score <= 2 AS bad, list_distinct(regexp_extract_all(
           nfc_normalize(lower(concat_ws(chr(10), review_comment_title, review_comment_message))),
           '\p{L}[\p{L}\p{M}]*')) AS words
  FROM stg_order_reviews WHERE review_score IN (1, 2, 4, 5)),
counted AS (
  SELECT unnest(words) AS word, bad FROM reviews)
SELECT word, count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (NOT bad) AS good_reviews,
       count(*) FILTER (bad) / count(*)
       / nullif((SELECT avg(CAST(bad AS INT)) FROM reviews WHERE len(words) > 0), 0) AS lift
FROM counted GROUP BY 1
