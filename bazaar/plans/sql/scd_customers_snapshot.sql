WITH c1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY ingestion_date DESC, customer_unique_id ASC NULLS LAST,
               customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST,
               customer_state ASC NULLS LAST) AS rn
    FROM raw_customers WHERE ingestion_date < '2018-01-01') t WHERE rn = 1),
c2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY ingestion_date DESC, customer_unique_id ASC NULLS LAST,
               customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST,
               customer_state ASC NULLS LAST) AS rn
    FROM raw_customers) t WHERE rn = 1),
r1 AS (SELECT customer_unique_id, customer_id, customer_zip_code_prefix, customer_city,
              customer_state, 1 AS present
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                                          ORDER BY customer_id ASC NULLS LAST) AS k FROM c1) x
       WHERE k = 1),
r2 AS (SELECT customer_unique_id, customer_id, customer_zip_code_prefix, customer_city,
              customer_state, 1 AS present
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                                          ORDER BY customer_id ASC NULLS LAST) AS k FROM c2) x
       WHERE k = 1),
j AS (
  SELECT r1.customer_unique_id AS u1, r1.customer_id AS i1, r1.customer_zip_code_prefix AS z1,
         r1.customer_city AS ci1, r1.customer_state AS s1, r1.present AS p1,
         r2.customer_unique_id AS u2, r2.customer_id AS i2, r2.customer_zip_code_prefix AS z2,
         r2.customer_city AS ci2, r2.customer_state AS s2, r2.present AS p2,
         (r1.present IS NOT NULL AND r2.present IS NOT NULL AND
          (r1.customer_zip_code_prefix IS DISTINCT FROM r2.customer_zip_code_prefix OR
           r1.customer_city IS DISTINCT FROM r2.customer_city OR
           r1.customer_state IS DISTINCT FROM r2.customer_state)) AS changed
  FROM r1 FULL OUTER JOIN r2 ON r1.customer_unique_id IS NOT DISTINCT FROM r2.customer_unique_id)
SELECT u1 AS customer_unique_id, i1 AS customer_id, z1 AS customer_zip_code_prefix,
       ci1 AS customer_city, s1 AS customer_state,
       md5(concat_ws('|', u1, '2018-01-01 00:00:00')) AS scd_id,
       TIMESTAMP '2018-01-01 00:00:00' AS updated_at, TIMESTAMP '2018-01-01 00:00:00' AS valid_from,
       CASE WHEN changed THEN TIMESTAMP '2018-11-01 00:00:00' END AS valid_to
FROM j WHERE p1 IS NOT NULL
UNION ALL
SELECT u2, i2, z2, ci2, s2, md5(concat_ws('|', u2, '2018-11-01 00:00:00')),
       TIMESTAMP '2018-11-01 00:00:00', TIMESTAMP '2018-11-01 00:00:00', NULL
FROM j WHERE p2 IS NOT NULL AND (p1 IS NULL OR changed)
