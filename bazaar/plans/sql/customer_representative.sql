-- uses: stg_customers
SELECT customer_unique_id, customer_id, customer_zip_code_prefix, customer_city, customer_state
FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                                   ORDER BY customer_id ASC NULLS LAST) AS rn
      FROM stg_customers) t
WHERE rn = 1
