"""The stored curated tables: SQL over them from any session, and the full refresh of both facts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.scd2 import current_versions
from bazaar.operators.store import TableStore
from bazaar.plans.customers import two_run_history
from bazaar.plans.incremental import ITEM_KEYS, ORDER_KEYS, incremental_items, incremental_orders
from bazaar.plans.lake import Lake
from bazaar.plans.mart import monthly_report
from bazaar.plans.refresh import BY_PURCHASE
from bazaar.session import configure, run_folder

# The default question: persons, orders and GMV by the state where each person lives now.
BY_CURRENT_STATE = """
SELECT c.customer_state, count(DISTINCT f.customer_unique_id) AS persons, count(*) AS order_count, sum(f.gmv) AS gmv
FROM fct_orders f JOIN dim_customers c ON c.customer_unique_id = f.customer_unique_id
GROUP BY c.customer_state
"""


def store_tables(spark: SparkSession, source_dir: str, root: str) -> TableStore:
    """Build every curated table from all raw rows and store it under its name in ``root``."""
    lake, tables = Lake(spark, source_dir), TableStore(spark, root)
    tables.replace("scd_customers", two_run_history(spark, source_dir, os.path.join(run_folder(spark, "history"), "runs")))
    tables.replace("dim_customers", current_versions(tables.read("scd_customers")))
    tables.replace("fct_orders", lake.fct_orders, BY_PURCHASE)
    tables.replace("fct_order_items", lake.fct_order_items, BY_PURCHASE)
    for name in ("dim_products", "dim_sellers", "dim_dates"):
        tables.replace(name, getattr(lake, name))
    tables.replace("mart_monthly_gmv", monthly_report(tables.read("fct_orders")))
    return tables


def stored_sql(spark: SparkSession, root: str, statement: str = BY_CURRENT_STATE) -> DataFrame:
    """Run SQL over the tables stored in ``root``, each a view under its name; nothing is rebuilt.

    Works on a warehouse's ``curated`` folder from any later session.  Facts also show
    their folder column ``purchase_month``; a filter on it opens only those months.
    """
    TableStore(configure(spark), root).register_views()
    return spark.sql(statement)


def full_refresh(lake: Lake, tables: TableStore) -> DataFrame:
    """Replace both stored facts by facts over all landed rows; the order fact with what changed.

    Incremental runs skip orders bought before their lookback, however late a
    change arrives; this picks them up.  Until a new version is whole, readers see the old one.
    ``change`` is ``added``, ``changed`` or ``unchanged`` against the fact before.
    """
    before = tables.read("fct_orders")
    tables.replace("fct_orders", lake.fct_orders, BY_PURCHASE)
    tables.replace("fct_order_items", lake.fct_order_items, BY_PURCHASE)
    after = tables.read("fct_orders")
    row = F.struct(*after.columns)
    old = before.select(F.col("order_id").alias("__id"), row.alias("__before"))
    change = (F.when(F.col("__id").isNull(), "added").when(~row.eqNullSafe(F.col("__before")), "changed")
              .otherwise("unchanged"))
    return after.join(old, F.col("order_id") == F.col("__id"), "left").select(*after.columns, change.alias("change"))


# jobs ---------------------------------------------------------------------------

def stored_tables_sql(spark: SparkSession, source_dir: str, statement: str = BY_CURRENT_STATE) -> DataFrame:
    """Store the curated tables once, then answer a SQL statement from what is stored."""
    root = run_folder(configure(spark), "stored_tables_sql")
    store_tables(spark, source_dir, root)
    return stored_sql(spark, root, statement)


def facts_full_refresh(spark: SparkSession, source_dir: str, cutoff: str = "2018-06-01") -> DataFrame:
    """Facts kept by an incremental run after ``cutoff``, then refreshed whole; what changed per order."""
    early, lake = Lake(spark, source_dir, ingested_before=cutoff), Lake(spark, source_dir)
    tables = TableStore(spark, run_folder(spark, "facts_full_refresh"))
    for name, delta, keys in (("fct_orders", incremental_orders, ORDER_KEYS), ("fct_order_items", incremental_items, ITEM_KEYS)):
        tables.replace(name, getattr(early, name), BY_PURCHASE)
        tables.merge(name, delta(lake, tables.read(name)), keys)
    return full_refresh(lake, tables)
