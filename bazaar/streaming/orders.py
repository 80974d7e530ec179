"""Structured Streaming jobs over arriving raw exports.

Files arriving in a folder are read with ``readStream`` and processed in
micro-batches with ``trigger(availableNow=True)`` (or any other trigger).
Progress lives in the checkpoint folder, and every sink is idempotent per
batch, so a query stopped at any point and restarted neither loses nor
repeats rows:

* the raw landing uses the file sink, whose commit log makes it exactly-once;
* each order's current row lives in the state store, so a batch touches
  only its own orders; the order fact is merged per batch by key and the
  monthly counts are versioned per batch (re-running a batch rewrites the
  same result);
* per-day freshness is a streaming aggregation kept in the state store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.columns import strict_timestamp, year_month
from bazaar.operators.partitioned import MONTH_COL, read_by_month
from bazaar.operators.upsert import materialize, merge_partitions, reject_duplicate_keys
from bazaar.plans import facts, intermediate, staging
from bazaar.sources.files import exists, list_dirs
from bazaar.sources.raw import INGESTION_DATE, raw_schema

def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def order_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """raw_orders rows as files arrive in ``folder`` (Parquet, declared schema)."""
    return (spark.readStream.schema(raw_schema("raw_orders"))
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


# landing --------------------------------------------------------------------------

def land_item_stream(spark: SparkSession, arriving: str, raw_root: str, checkpoint: str,
                     files_per_batch: int = 1) -> None:
    """Append arriving order-item rows to their ingestion_date partitions, exactly once."""
    stream = (spark.readStream.schema(raw_schema("raw_order_items"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(arriving))
    _run(stream.writeStream.format("parquet").outputMode("append")
         .partitionBy(INGESTION_DATE).option("path", os.path.join(raw_root, "raw_order_items")),
         checkpoint)


def landed_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows per ingestion_date of the landed items (only committed files are read)."""
    landed = spark.read.schema(raw_schema("raw_order_items")).parquet(
        os.path.join(raw_root, "raw_order_items"))
    return landed.groupBy(INGESTION_DATE).agg(F.count(F.lit(1)).alias("row_count"))


# current rows in the state store ---------------------------------------------------

ORDER_COLUMNS = raw_schema("raw_orders").fieldNames()
COUNTS_SCHEMA = "year_month string, order_count bigint, canceled_orders bigint"
SEEN_SCHEMA = "order_id string, year_month string, canceled int, v bigint"


def _falling(text: str) -> Column:
    """Text that sorts in the opposite order of column ``text``."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("~"))


def current_rows_so_far(stream: DataFrame) -> DataFrame:
    """Per micro-batch, the current row of every order that the batch holds, over all rows seen so far.

    The current row is the smallest one by the rule of
    :func:`bazaar.operators.dedup.current_rows`, so a streaming aggregate
    keeps it in the state store (checkpointed, kept across restarts, updated
    only for the orders present in a batch); a later-arriving row with an
    older landing never replaces a newer one.
    """
    others = [c for c in ORDER_COLUMNS if c not in ("order_id", INGESTION_DATE)]
    rank = F.struct(_falling(INGESTION_DATE).alias("age"),
                    *[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("text")).alias(c) for c in others],
                    F.col(INGESTION_DATE))
    best = stream.groupBy("order_id").agg(F.min(rank).alias("best"))
    text = {c: F.col(f"best.{c}.text") for c in others} | {
        "order_id": F.col("order_id"), INGESTION_DATE: F.col(f"best.{INGESTION_DATE}")}
    return best.select(*[text[c].alias(c) for c in ORDER_COLUMNS])


def count_deltas(now: DataFrame, before: DataFrame) -> DataFrame:
    """+1 for each order's row in ``now`` and -1 for its latest row in ``before``, per month."""
    old = (before.join(now.select("order_id"), "order_id", "left_semi").groupBy("order_id")
           .agg(F.max_by(F.struct("year_month", "canceled"), "v").alias("last")).select("last.*"))
    signed = now.select("year_month", "canceled", F.lit(1).alias("d")).union(
        old.select("year_month", -F.col("canceled"), F.lit(-1)))
    return signed.groupBy("year_month").agg(F.sum("d").alias("order_count"), F.sum("canceled").alias("canceled_orders"))


def _latest_version(spark: SparkSession, folder: str, before: int):
    done = sorted(int(d.split("=")[1]) for d in list_dirs(spark, folder) if d.startswith("v="))
    done = [v for v in done if v < before
            and exists(spark, os.path.join(folder, f"v={v}", "_SUCCESS"))]
    return done[-1] if done else None


def stream_monthly_counts(spark: SparkSession, arriving: str, counts_dir: str,
                          checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Monthly order and cancellation counts over current rows, kept up to date per batch.

    The counts table is one row per month; batch ``b`` writes version
    ``v=b`` as version ``b-1`` plus the batch's deltas, so re-running a batch
    rewrites the same version and nothing is counted twice.  What each batch
    counted lies beside it, under ``counted``: month and cancellation of its orders.
    """
    seen_dir = os.path.join(counts_dir, "counted")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        prev = _latest_version(spark, counts_dir, batch_id)
        base = (spark.read.schema(COUNTS_SCHEMA).parquet(os.path.join(counts_dir, f"v={prev}"))
                if prev is not None else spark.createDataFrame([], COUNTS_SCHEMA))
        (batch.select("order_id", year_month(strict_timestamp("order_purchase_timestamp")).alias("year_month"),
                      F.coalesce((F.col("order_status") == "canceled").cast("int"), F.lit(0)).alias("canceled"))
         .write.mode("overwrite").parquet(os.path.join(seen_dir, f"v={batch_id}")))
        seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_dir)
        merged = base.unionByName(count_deltas(seen.where(F.col("v") == batch_id), seen.where(F.col("v") < batch_id))) \
            .groupBy("year_month").agg(
            F.sum("order_count").alias("order_count"),
            F.sum("canceled_orders").alias("canceled_orders")).where("order_count != 0")
        merged.coalesce(1).write.mode("overwrite").parquet(
            os.path.join(counts_dir, f"v={batch_id}"))

    _run(current_rows_so_far(order_stream(spark, arriving, files_per_batch)).writeStream
         .outputMode("update").foreachBatch(batch_fn), checkpoint)
    last = _latest_version(spark, counts_dir, 1 << 62)
    return spark.read.schema(COUNTS_SCHEMA).parquet(os.path.join(counts_dir, f"v={last}"))


# order fact ----------------------------------------------------------------------

def summarised_children(spark: SparkSession, children: dict, folder: str) -> dict:
    """What the order fact takes from the child tables, per order or buyer, computed once and stored."""
    tables = {"items_agg": intermediate.summarise_items(children["stg_order_items"]),
              "payments_agg": intermediate.summarise_payments(children["stg_order_payments"]),
              "reviews": intermediate.newest_reviews(children["stg_order_reviews"]),
              "stg_customers": children["stg_customers"].select("customer_id", "customer_unique_id", "customer_state")}
    return {name: materialize(spark, df, df.schema, os.path.join(folder, name)) for name, df in tables.items()}


def stream_order_fact(spark: SparkSession, arriving: str, children: dict, fact_path: str,
                      fact_schema: T.StructType, checkpoint: str, work_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Keep the order fact current from the stream, upserting changed orders by order_id.

    Each batch carries the current rows of its own orders (from the state
    store); their fact rows are rebuilt with the children, which are read whole
    and summarised once per start, and merged into the month-partitioned fact,
    rewriting touched months only.
    """
    parts = summarised_children(spark, children, os.path.join(work_dir, f"children-{uuid.uuid4().hex[:8]}"))

    def batch_fn(current: DataFrame, batch_id: int) -> None:
        wd = os.path.join(work_dir, str(batch_id))
        delta = facts.build_order_fact(staging.stage_orders(current), **parts)
        stored = materialize(spark, delta, fact_schema, os.path.join(wd, "delta"))
        reject_duplicate_keys(stored, ["order_id"])
        merge_partitions(spark, fact_path, fact_schema, stored, ["order_id"], MONTH_COL,
                         F.date_format("order_purchase_timestamp", "yyyy-MM"))

    _run(current_rows_so_far(order_stream(spark, arriving, files_per_batch)).writeStream
         .outputMode("update").foreachBatch(batch_fn), checkpoint)
    return read_by_month(spark, fact_path, fact_schema).drop(MONTH_COL)


# freshness ---------------------------------------------------------------------------

def freshness_by_day(per_day: DataFrame, warn_hours: int = 36, error_hours: int = 72) -> DataFrame:
    """Freshness after each landed day from the per-day newest purchase.

    ``per_day`` has one row per ingestion_date; the running maximum is a
    window over those rows (one per calendar day).
    """
    w = Window.orderBy(INGESTION_DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = per_day.select(INGESTION_DATE, F.max("day_newest").over(w).alias("newest"))
    as_of = F.date_add(F.col(INGESTION_DATE).cast("date"), 1).cast("timestamp_ntz")
    age = F.timestamp_diff("SECOND", F.col("newest"), as_of)
    return r.select(INGESTION_DATE, "newest", age.alias("age_seconds")).withColumn(
        "status", F.when(F.col("newest").isNull(), "error")
        .when(F.col("age_seconds") <= warn_hours * 3600, "pass")
        .when(F.col("age_seconds") <= error_hours * 3600, "warn").otherwise("error"))


def stream_freshness(spark: SparkSession, arriving: str, report_path: str,
                     checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Newest purchase per landed day kept in the state store; report after each batch."""
    per_day = order_stream(spark, arriving, files_per_batch).groupBy(INGESTION_DATE).agg(
        F.max(strict_timestamp("order_purchase_timestamp")).alias("day_newest"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        freshness_by_day(batch).write.mode("overwrite").parquet(report_path)

    _run(per_day.writeStream.outputMode("complete").foreachBatch(batch_fn), checkpoint)
    return spark.read.parquet(report_path)
