-- uses: fct_orders
SELECT * FROM fct_orders
