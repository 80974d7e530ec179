"""bazaar: marketplace order analytics on Apache Spark.

The package turns the raw exports of an online marketplace (orders, items,
payments, reviews, customers, products, sellers, geolocation and a category
translation seed) into typed staging tables, order-grain intermediates, a star
schema of facts and dimensions, a monthly revenue report, data-quality checks,
incremental upserts and type-2 customer history.

Layout:

* ``sources``   - raw-zone readers and writers (CSV, Parquet landing, catalog).
* ``functions`` - column expressions (strict casts, GMV, lateness, ratios).
* ``operators`` - generic table operators (current row per key, upsert,
  SCD2, data-quality checks, month-partitioned storage).
* ``plans``     - the marketplace models and reports built from those parts,
  plus one ``(spark, source_dir)`` job per published query.
* ``streaming`` - Structured Streaming variants of landing and upserts.
"""

__version__ = "0.1.0"
