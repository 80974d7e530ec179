"""Streaming jobs resumed from their checkpoint equal one batch over all rows.

Arrival files are cut from the test tables; they stand in for files landing
over time.
"""

import os

from pyspark.sql import functions as F

from bazaar.operators.dedup import current_rows
from bazaar.plans.lake import Lake
from bazaar.sources.raw import INGESTION_DATE, read_raw
from bazaar.streaming import orders as S


def cut_arrivals(spark, table_df, folder, parts, first):
    """Write the rows whose hash bucket is < first now, the rest as a second wave."""
    bucket = F.abs(F.xxhash64(*table_df.columns)) % parts
    table_df.where(bucket < first).repartition(first).write.mode("append").parquet(folder)
    return table_df.where(bucket >= first)


def test_order_fact_stream_resumes_exactly(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.01")
    lake = Lake(spark, src)
    arriving = str(tmp_path / "arriving")
    rest = cut_arrivals(spark, read_raw(spark, src, "raw_orders"), arriving, 6, 3)
    children = {"stg_order_items": lake.stg_order_items,
                "stg_order_payments": lake.stg_order_payments,
                "stg_order_reviews": lake.stg_order_reviews,
                "stg_customers": lake.stg_customers}
    args = (children, str(tmp_path / "fact"), lake.fct_orders.schema,
            str(tmp_path / "ckpt"), str(tmp_path / "work"))
    S.stream_order_fact(spark, arriving, *args)
    rest.repartition(3).write.mode("append").parquet(arriving)
    got = S.stream_order_fact(spark, arriving, *args)
    want = lake.fct_orders.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_item_landing_stream_resumes_exactly(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.01")
    arriving = str(tmp_path / "arriving")
    items = read_raw(spark, src, "raw_order_items")
    rest = cut_arrivals(spark, items, arriving, 4, 2)
    S.land_item_stream(spark, arriving, str(tmp_path / "raw"), str(tmp_path / "ckpt"))
    rest.repartition(2).write.mode("append").parquet(arriving)
    S.land_item_stream(spark, arriving, str(tmp_path / "raw"), str(tmp_path / "ckpt"))
    # A third start with nothing new writes nothing twice.
    S.land_item_stream(spark, arriving, str(tmp_path / "raw"), str(tmp_path / "ckpt"))
    got = S.landed_counts(spark, str(tmp_path / "raw"))
    want = items.groupBy(INGESTION_DATE).count().withColumnRenamed("count", "row_count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_freshness_stream_matches_batch(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.01")
    arriving = str(tmp_path / "arriving")
    rest = cut_arrivals(spark, read_raw(spark, src, "raw_orders"), arriving, 4, 2)
    S.stream_freshness(spark, arriving, str(tmp_path / "report"), str(tmp_path / "ckpt"))
    rest.repartition(2).write.mode("append").parquet(arriving)
    got = S.stream_freshness(spark, arriving, str(tmp_path / "report"), str(tmp_path / "ckpt"))
    from bazaar.functions.columns import strict_timestamp
    per_day = read_raw(spark, src, "raw_orders").groupBy(INGESTION_DATE).agg(
        F.max(strict_timestamp("order_purchase_timestamp")).alias("day_newest"))
    want = S.freshness_by_day(per_day)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_counts_stream_resumes_exactly(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    arriving = str(tmp_path / "arriving")
    rest = cut_arrivals(spark, read_raw(spark, src, "raw_orders"), arriving, 4, 2)
    S.stream_monthly_counts(spark, arriving, str(tmp_path / "counts"), str(tmp_path / "ckpt"))
    rest.repartition(2).write.mode("append").parquet(arriving)
    got = S.stream_monthly_counts(spark, arriving, str(tmp_path / "counts"),
                                  str(tmp_path / "ckpt"))
    orders = Lake(spark, src).stg_orders
    want = orders.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month")) \
        .agg(F.count(F.lit(1)).alias("order_count"),
             F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_current_rows_of_a_stream_follow_the_current_row_rule(spark):
    # Made-up landings of three orders: ties, missing texts, and a day that is the beginning of another.
    columns = S.ORDER_COLUMNS
    def row(order, day, status, buyer):
        return tuple({"order_id": order, INGESTION_DATE: day, "order_status": status, "customer_id": buyer}.get(c)
                     for c in columns)
    rows = spark.createDataFrame(
        [row("a", "2018-01-02", "shipped", "x"), row("a", "2018-01-10", "canceled", "y"), row("a", "2018-01-1", "b", "a"),
         row("b", "2018-01-01", None, "x"), row("b", "2018-01-01", "shipped", "x"), row("b", "2018-01-01", "a", None),
         row("c", "2017-12-31", None, None), row("c", "2017-12-31", None, None)],
        ", ".join(f"{c} string" for c in columns))
    got = S.current_rows_so_far(rows)
    want = current_rows(rows, ["order_id"], drop_version=False).select(*columns)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_replaced_rows_leave_their_month(spark):
    schema = "order_id string, year_month string, canceled int, v bigint"
    before = spark.createDataFrame([("a", "2018-01", 0, 0), ("a", "2018-02", 1, 1), ("b", "2018-01", 0, 0)], schema)
    now = spark.createDataFrame([("a", "2018-03", 0, 2), ("c", None, 1, 2)], schema)
    got = {tuple(r) for r in S.count_deltas(now, before).collect()}
    assert got == {("2018-03", 1, 0), ("2018-02", -1, -1), (None, 1, 1)}


def test_order_fact_stream_reads_child_tables_once(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    lake, arriving = Lake(spark, src), str(tmp_path / "arriving")
    read_raw(spark, src, "raw_orders").repartition(2).write.parquet(arriving)
    items, seen = lake.stg_order_items, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    children = {"stg_order_items": items.mapInArrow(counted, items.schema),
                "stg_order_payments": lake.stg_order_payments,
                "stg_order_reviews": lake.stg_order_reviews,
                "stg_customers": lake.stg_customers}
    S.stream_order_fact(spark, arriving, children, str(tmp_path / "fact"), lake.fct_orders.schema,
                        str(tmp_path / "ckpt"), str(tmp_path / "work"))
    assert seen.value == items.count()
