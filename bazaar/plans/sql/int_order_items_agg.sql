-- uses: int_order_items_agg
SELECT * FROM int_order_items_agg
