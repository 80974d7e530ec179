"""Jobs for the staging, intermediate and mart models.

Each function takes a session and the folder holding the raw tables and
returns the model as a DataFrame.  Jobs whose model is stored (the facts and
the monthly report) write it under the session's shared checkpoint folder and
return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import late_delivery_flag, order_gmv, whole_days_between
from bazaar.operators.partitioned import read_by_month, write_by_month
from bazaar.plans import facts, mart
from bazaar.plans.lake import Lake
from bazaar.plans.quality import fact_checks, item_fact_checks
from bazaar.plans.staging import translate_categories
from bazaar.session import run_folder
from bazaar.sources import files
from bazaar.operators.quality import RESULT_SCHEMA, run_checks


# staging ---------------------------------------------------------------------

def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders: one current row per order, life-cycle times typed."""
    return Lake(spark, source_dir).stg_orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged items: typed line number, price, freight and shipping limit."""
    return Lake(spark, source_dir).stg_order_items


def stg_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments: typed sequence, installments and value."""
    return Lake(spark, source_dir).stg_order_payments


def stg_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews: typed score and times, empty comments as null."""
    return Lake(spark, source_dir).stg_order_reviews


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged buyers: one current row per customer_id."""
    return Lake(spark, source_dir).stg_customers


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sellers: one current row per seller_id."""
    return Lake(spark, source_dir).stg_sellers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products: integer measures and the English category."""
    return Lake(spark, source_dir).stg_products


def category_translation_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw product row (repeats kept) with its English category."""
    lake = Lake(spark, source_dir)
    products = lake.raw("raw_products").select("product_id", "product_category_name")
    out = translate_categories(products, lake.seed, out_col="product_category_english")
    return out.select("product_id", "product_category_name", "product_category_english")


# intermediate ----------------------------------------------------------------

def int_order_items_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: lines, distinct products and sellers, price, freight, total."""
    return Lake(spark, source_dir).int_order_items_agg


def int_order_payments_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: total paid, most installments, payments and main payment type."""
    return Lake(spark, source_dir).int_order_payments_agg


def int_order_reviews_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest review of each order."""
    return Lake(spark, source_dir).int_order_reviews_dedup


# order measures --------------------------------------------------------------

def order_gmv_of(lake: Lake) -> DataFrame:
    items = lake.int_order_items_agg.select("order_id", "total_order_value")
    j = lake.stg_orders.join(items, "order_id", "left")
    return j.select("order_id", "order_status",
                    order_gmv("order_status", "total_order_value").alias("gmv"))


def order_gmv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV of each staged order (price plus freight; 0 when not live)."""
    return order_gmv_of(Lake(spark, source_dir))


def late_delivery_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late, on time or undelivered, per staged order."""
    o = Lake(spark, source_dir).stg_orders
    return o.select("order_id", late_delivery_flag(
        "order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late_delivery"))


def delivery_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole 24-hour periods from purchase to delivery, per staged order."""
    o = Lake(spark, source_dir).stg_orders
    return o.select("order_id", whole_days_between(
        "order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"))


# facts and dimensions --------------------------------------------------------

def store_gated(spark: SparkSession, df: DataFrame, folder: str, name: str, ts_col: str,
                keys: list[str], checks) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` by month to a staging folder, test it, publish it on a pass.

    The checks run on the written rows (the data is computed once).  The
    table is moved to ``<folder>/<name>`` only when every check passes;
    otherwise it stays in ``<folder>/_staged/<name>`` and nothing downstream
    should read it.  Returns the stored rows and the check results, which
    stay in ``<folder>/_tests/<name>``.
    """
    staged = os.path.join(folder, "_staged", name)
    write_by_month(df, staged, ts_col, keys)
    stored = read_by_month(spark, staged, df.schema).drop("purchase_month")
    tests = os.path.join(folder, "_tests", name)
    run_checks(checks(stored)).coalesce(1).write.parquet(tests)
    results = spark.read.schema(RESULT_SCHEMA).parquet(tests)
    failed = results.where(F.col("status") == "fail").limit(1).count() > 0
    if not failed:
        final = os.path.join(folder, name)
        files.rename(spark, staged, final)
        stored = read_by_month(spark, final, df.schema).drop("purchase_month")
    return stored, results


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact, stored by purchase month and published only if its tests pass."""
    lake = Lake(spark, source_dir)
    stored, _ = store_gated(spark, lake.fct_orders, run_folder(spark, "fct_orders"),
                            "fct_orders", "order_purchase_timestamp", ["order_id"], fact_checks)
    return stored


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item fact, stored by purchase month and published only if its tests pass."""
    lake = Lake(spark, source_dir)
    stored, _ = store_gated(
        spark, lake.fct_order_items, run_folder(spark, "fct_order_items"), "fct_order_items",
        "order_purchase_timestamp", ["order_id", "order_item_id"],
        lambda t: item_fact_checks(t, lake.dim_products, lake.dim_sellers))
    return stored


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with English category, weight and dimensions."""
    return Lake(spark, source_dir).dim_products


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension: id, zip prefix, city and state."""
    return Lake(spark, source_dir).dim_sellers


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of every day from the first to the last purchase date."""
    return Lake(spark, source_dir).dim_dates


def order_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates of the first and last purchase."""
    return facts.order_date_bounds(Lake(spark, source_dir).stg_orders)


# monthly report --------------------------------------------------------------

def monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: GMV, orders, canceled and late orders."""
    return mart.monthly_rollup(Lake(spark, source_dir).order_measures)


def monthly_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation and late-delivery rates over all of each month's orders."""
    r = mart.with_rates(mart.monthly_rollup(Lake(spark, source_dir).order_measures))
    return r.select("year_month", "cancel_rate", "late_rate")


def gmv_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative GMV month by month."""
    r = mart.with_running_total(mart.monthly_rollup(Lake(spark, source_dir).order_measures))
    return r.select("year_month", "gmv", "gmv_cumulative")


def gmv_mom_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Previous listed month's GMV and the growth against it."""
    r = mart.with_growth(mart.monthly_rollup(Lake(spark, source_dir).order_measures))
    return r.select("year_month", "gmv_prev_month", "gmv_mom_growth")


def monthly_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly revenue report, computed without storing it."""
    return Lake(spark, source_dir).mart_monthly_gmv


def mart_monthly_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly revenue report, replaced whole as a table and read back sorted."""
    report = Lake(spark, source_dir).mart_monthly_gmv
    path = os.path.join(run_folder(spark, "mart_monthly_gmv"), "mart_monthly_gmv")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    stored = spark.read.schema(report.schema).parquet(path)
    return stored.orderBy(F.col("year_month").asc_nulls_last())

