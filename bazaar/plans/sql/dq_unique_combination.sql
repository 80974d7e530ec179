SELECT order_id, order_item_id, count(*) AS row_count FROM raw_order_items
GROUP BY 1, 2 HAVING count(*) > 1
