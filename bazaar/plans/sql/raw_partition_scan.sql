SELECT * FROM raw_orders WHERE ingestion_date = '2017-11-24'
