-- uses: fct_orders
SELECT f.order_id, o.customer_id FROM fct_orders f JOIN stg_orders o ON o.order_id = f.order_id
WHERE f.customer_unique_id IS NULL
