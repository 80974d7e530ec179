SELECT * FROM raw_orders WHERE substr(order_purchase_timestamp, 1, 10) = '2017-11-24'
