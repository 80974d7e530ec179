"""Audits of the raw zone: what landed, when, and whether it will stage cleanly."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import (strict_timestamp, valid_integer_text, valid_money_text,
                                      valid_timestamp_text)
from bazaar.plans.lake import Lake
from bazaar.session import run_folder
from bazaar.sources.raw import INGESTION_DATE, RAW_COLUMNS, RAW_TABLES, scan_partition


# scans and day slices ---------------------------------------------------------

def raw_partition_scan(spark: SparkSession, source_dir: str,
                       ingestion_date: str | None = "2017-11-24") -> DataFrame:
    """raw_orders as landed, whole or for one ingestion date, all strings."""
    return scan_partition(Lake(spark, source_dir).raw("raw_orders"), ingestion_date)


def day_orders(raw_orders: DataFrame, run_date: str) -> DataFrame:
    """Orders whose purchase text starts with ``run_date``; null or '' belong to no day."""
    return raw_orders.where(F.substring("order_purchase_timestamp", 1, 10) == F.lit(run_date))


def orders_day_filter(spark: SparkSession, source_dir: str,
                      run_date: str = "2017-11-24") -> DataFrame:
    """Raw order rows whose purchase text falls on ``run_date``."""
    return day_orders(Lake(spark, source_dir).raw("raw_orders"), run_date)


def day_slice(tables: dict[str, DataFrame], run_date: str) -> dict[str, DataFrame]:
    """One day's orders and the rows that belong to them, closed under foreign keys.

    Children follow their order's day, not their own dates; customers follow
    the day orders' ``customer_id``.  Semi-joins keep every matching child
    row once (repeats included) and never multiply rows; the day's key set is
    small and the adaptive planner broadcasts it by its runtime size.
    """
    orders = day_orders(tables["raw_orders"], run_date)
    order_keys = orders.select("order_id")
    cust_keys = orders.select("customer_id")
    out = {"raw_orders": orders}
    for t in ("raw_order_items", "raw_order_payments", "raw_order_reviews"):
        out[t] = tables[t].join(order_keys, "order_id", "left_semi")
    out["raw_customers"] = tables["raw_customers"].join(cust_keys, "customer_id", "left_semi")
    return out


def referential_day_slice(spark: SparkSession, source_dir: str,
                          run_date: str = "2017-11-24") -> DataFrame:
    """Row and key counts of each table of one day's slice."""
    lake = Lake(spark, source_dir)
    names = ["raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews",
             "raw_customers"]
    sl = day_slice({t: lake.raw(t) for t in names}, run_date)
    parts = []
    for t in names:
        key = "customer_id" if t == "raw_customers" else "order_id"
        parts.append(sl[t].agg(F.count(F.lit(1)).alias("row_count"),
                               F.count_distinct(key).alias("distinct_keys"))
                     .select(F.lit(t).alias("table_name"), "row_count", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_partition_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct first-column values of every landed (table, day)."""
    lake = Lake(spark, source_dir)
    parts = []
    for t in RAW_TABLES:
        first = RAW_COLUMNS[t][0]
        parts.append(lake.raw(t).groupBy(INGESTION_DATE).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(first).alias("distinct_first_key"))
            .select(F.lit(t).alias("table_name"), INGESTION_DATE, "row_count",
                    "distinct_first_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# timing of landings -------------------------------------------------------------

def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days between purchase and landing, per raw order row."""
    o = Lake(spark, source_dir).raw("raw_orders")
    purchase = strict_timestamp("order_purchase_timestamp")
    days = F.datediff(F.col(INGESTION_DATE).cast("date"), purchase.cast("date")).cast("int")
    return o.withColumn("days_late", days).groupBy("days_late").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"))


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes between consecutive landings of the same order.

    Statuses are reduced to the distinct ones per (order, landing day) first,
    so the pairing of consecutive days is bounded by the status vocabulary,
    whatever the number of rows.
    """
    o = Lake(spark, source_dir).raw("raw_orders")
    st = o.select("order_id", INGESTION_DATE, "order_status").distinct()
    days = st.select("order_id", INGESTION_DATE).distinct().withColumn(
        "__k", F.dense_rank().over(Window.partitionBy("order_id").orderBy(INGESTION_DATE)))
    st = st.join(days, ["order_id", INGESTION_DATE])
    a = st.select("order_id", F.col("__k").alias("__ka"), F.col("order_status").alias("from_status"))
    b = st.select(F.col("order_id").alias("__ob"), F.col("__k").alias("__kb"),
                  F.col("order_status").alias("to_status"))
    pairs = a.join(b, (F.col("order_id") == F.col("__ob")) & (F.col("__kb") == F.col("__ka") + 1))
    changed = pairs.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("order_id").alias("orders"))


def lookback_missed_orders(spark: SparkSession, source_dir: str,
                           lookback_days: int = 3) -> DataFrame:
    """Order rows a daily incremental run with a lookback would silently skip.

    The bound of each landing day comes from the newest purchase landed on
    earlier days: a per-day maximum (one row per day) and a running maximum
    over those few rows.
    """
    o = Lake(spark, source_dir).raw("raw_orders")
    ts = strict_timestamp("order_purchase_timestamp")
    per_day = o.groupBy(INGESTION_DATE).agg(F.max(ts).alias("__day_max"))
    w = Window.orderBy(INGESTION_DATE).rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_day.select(
        INGESTION_DATE,
        (F.coalesce(F.max("__day_max").over(w), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
         - F.expr(f"INTERVAL {lookback_days * 24} HOURS")).alias("__bound"))
    j = o.withColumn("__ts", ts).join(bounds, INGESTION_DATE)
    missed = j.where(F.col("__ts").isNull() | (F.col("__ts") < F.col("__bound")))
    return missed.select(INGESTION_DATE, "order_id", "order_purchase_timestamp",
                         "order_status").distinct()


# conversions ----------------------------------------------------------------------

# (table, column, target type, '' allowed as null) for every typed raw column.
TYPED_COLUMNS = [
    ("raw_orders", "order_purchase_timestamp", "timestamp", True),
    ("raw_orders", "order_approved_at", "timestamp", True),
    ("raw_orders", "order_delivered_carrier_date", "timestamp", True),
    ("raw_orders", "order_delivered_customer_date", "timestamp", True),
    ("raw_orders", "order_estimated_delivery_date", "timestamp", True),
    ("raw_order_items", "order_item_id", "int", False),
    ("raw_order_items", "shipping_limit_date", "timestamp", True),
    ("raw_order_items", "price", "decimal", False),
    ("raw_order_items", "freight_value", "decimal", False),
    ("raw_order_payments", "payment_sequential", "int", False),
    ("raw_order_payments", "payment_installments", "int", False),
    ("raw_order_payments", "payment_value", "decimal", False),
    ("raw_order_reviews", "review_score", "int", False),
    ("raw_order_reviews", "review_creation_date", "timestamp", True),
    ("raw_order_reviews", "review_answer_timestamp", "timestamp", True),
    ("raw_products", "product_weight_g", "int", True),
    ("raw_products", "product_length_cm", "int", True),
    ("raw_products", "product_height_cm", "int", True),
    ("raw_products", "product_width_cm", "int", True),
]

_VALID = {"timestamp": valid_timestamp_text, "int": valid_integer_text,
          "decimal": valid_money_text}


def conversion_failures(raw: DataFrame, table: str) -> DataFrame:
    """Every (column, value) of ``raw`` that staging could not convert, one row each.

    All typed columns of the table are checked in one scan: each row is
    turned into an array of (column, value, ok) and exploded.
    """
    specs = [(c, kind, blank_ok) for t, c, kind, blank_ok in TYPED_COLUMNS if t == table]
    cells = []
    for c, kind, blank_ok in specs:
        v = F.col(c)
        ok = v.isNull() | (v == F.lit("")) & F.lit(blank_ok) | _VALID[kind](v)
        cells.append(F.struct(F.lit(c).alias("column_name"), v.alias("raw_value"),
                              ok.alias("ok")))
    exploded = raw.select(F.explode(F.array(*cells)).alias("__cell"))
    return exploded.where(~F.col("__cell.ok")).select(
        F.lit(table).alias("table_name"), "__cell.column_name", "__cell.raw_value")


def split_convertible(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows that will stage, rows set aside with the columns that fail as ``reason``)."""
    specs = [(c, kind, blank_ok) for t, c, kind, blank_ok in TYPED_COLUMNS if t == table]
    reasons = []
    for c, kind, blank_ok in specs:
        v = F.col(c)
        ok = v.isNull() | (v == F.lit("")) & F.lit(blank_ok) | _VALID[kind](v)
        reasons.append(F.when(~ok, F.lit(f"{c} is not a valid {kind}")))
    tagged = raw.withColumn("reason", F.concat_ws("; ", *reasons))
    good = tagged.where(F.col("reason") == "").drop("reason")
    bad = tagged.where(F.col("reason") != "")
    return good, bad


def raw_cast_quarantine(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Set rows aside that staging could not convert, and count their failing values.

    The rows go to ``<quarantine_dir>/<table>`` with their ``reason``; by
    default that is a folder of the run.  The result counts each failing
    (table, column, value).
    """
    folder = quarantine_dir or run_folder(spark, "raw_cast_quarantine")
    lake = Lake(spark, source_dir)
    tables = sorted({t for t, *_ in TYPED_COLUMNS})
    out = None
    for t in tables:
        _, bad = split_convertible(lake.raw(t), t)
        path = os.path.join(folder, t)
        bad.write.parquet(path)
        f = conversion_failures(spark.read.schema(bad.schema).parquet(path), t)
        out = f if out is None else out.unionByName(f)
    return out.groupBy("table_name", "column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("row_count"))


# freshness ----------------------------------------------------------------------

def freshness(raw_orders: DataFrame, as_of, warn_hours: int = 36,
              error_hours: int = 72) -> DataFrame:
    """Age of the newest purchase at ``as_of``: pass, warn above 36 h, error above 72 h."""
    newest = raw_orders.agg(F.max(strict_timestamp("order_purchase_timestamp")).alias("newest"))
    age = F.timestamp_diff("SECOND", F.col("newest"), F.lit(as_of).cast("timestamp_ntz"))
    return newest.select("newest", age.alias("age_seconds")).withColumn(
        "status",
        F.when(F.col("newest").isNull(), "error")
        .when(F.col("age_seconds") <= warn_hours * 3600, "pass")
        .when(F.col("age_seconds") <= error_hours * 3600, "warn")
        .otherwise("error"))


def source_freshness(spark: SparkSession, source_dir: str,
                     as_of: str = "2018-10-19 12:00:00") -> DataFrame:
    """Age of the newest purchase at ``as_of``, with pass / warn / error."""
    return freshness(Lake(spark, source_dir).raw("raw_orders"), as_of)
