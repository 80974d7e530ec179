"""Ad-hoc SQL over the raw and curated tables.

Every raw table and every model of a :class:`~bazaar.plans.lake.Lake` is
registered as a temporary view under its own name, so a caller's SQL is
planned by Catalyst across all layers, with filters and column pruning
reaching the Parquet scans.  ``scd_customers`` is the address history of one
run per landing day, and ``dim_customers`` holds its open versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators.scd2 import current_versions, replay_history
from bazaar.plans.customers import FIRST_RUN_DAY
from bazaar.plans.lake import Lake
from bazaar.sources.raw import RAW_TABLES, SEED_TABLE

MODELS = ["stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews",
          "stg_customers", "stg_sellers", "stg_products", "int_order_items_agg",
          "int_order_payments_agg", "int_order_reviews_dedup", "fct_orders", "fct_order_items",
          "dim_products", "dim_sellers", "dim_dates", "mart_monthly_gmv"]

# The default question: live GMV and orders by buyer state and year.
DEFAULT_SQL = """
SELECT f.customer_state,
       year(f.order_purchase_timestamp) AS purchase_year,
       count(*) AS orders,
       sum(f.gmv) AS gmv
FROM fct_orders f
WHERE f.order_purchase_timestamp IS NOT NULL
GROUP BY f.customer_state, year(f.order_purchase_timestamp)
"""


def register_views(lake: Lake) -> list[str]:
    names = []
    for t in RAW_TABLES:
        lake.raw(t).createOrReplaceTempView(t)
        names.append(t)
    lake.seed.createOrReplaceTempView(SEED_TABLE)
    names.append(SEED_TABLE)
    for m in MODELS:
        getattr(lake, m).createOrReplaceTempView(m)
        names.append(m)
    history = replay_history(lake.raw("raw_customers"), FIRST_RUN_DAY)
    history.createOrReplaceTempView("scd_customers")
    current_versions(history).createOrReplaceTempView("dim_customers")
    return [*names, "scd_customers", "dim_customers"]


def run_sql(spark: SparkSession, source_dir: str, sql: str) -> DataFrame:
    """Run ``sql`` with every raw table and model of ``source_dir`` as a view."""
    register_views(Lake(spark, source_dir))
    return spark.sql(sql)


def adhoc_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live GMV and orders by buyer state and purchase year, through ad-hoc SQL."""
    return run_sql(spark, source_dir, DEFAULT_SQL)
