SELECT customer_id AS value, count(*) AS row_count FROM raw_customers
WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
