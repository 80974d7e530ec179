-- uses: int_order_payments_agg
SELECT * FROM int_order_payments_agg
