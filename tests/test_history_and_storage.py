"""Laws of the stateful operators: SCD2 history, upserts, month storage, landing, ranks.

Rows built here are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.operators.partitioned import read_time_range, write_by_month
from bazaar.plans.lake import Lake
from bazaar.plans.reports import global_row_number, ntile_of

HISTORY_COLS = ["customer_unique_id", "customer_id", "customer_zip_code_prefix",
                "customer_city", "customer_state", "valid_from", "valid_to"]


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def fact_rows(spark, rows):
    from decimal import Decimal
    rows = [(o, ts, Decimal(g)) for o, ts, g in rows]
    return spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz, "
                                       "gmv decimal(21,2)")


def test_sql_joins_facts_to_the_customer_dimension(spark, data_dir):
    from bazaar.plans.adhoc import run_sql
    got = run_sql(spark, os.path.join(data_dir, "sf0.001"), """
        select count(*) n, count(d.customer_unique_id) known from fct_orders f
        left join dim_customers d on f.customer_unique_id = d.customer_unique_id""").first()
    assert got.n == Lake(spark, os.path.join(data_dir, "sf0.001")).stg_orders.count() and 0 < got.known <= got.n


def test_month_range_read_equals_filter(spark, data_dir):
    fact = Lake(spark, os.path.join(data_dir, "sf0.01")).fct_orders
    with tempfile.TemporaryDirectory() as tmp:
        path = os.path.join(tmp, "fact")
        write_by_month(fact, path, "order_purchase_timestamp", ["order_id"])
        got = read_time_range(spark, path, fact.schema, "order_purchase_timestamp",
                              "2017-11-20 00:00:00", "2018-01-10 00:00:00").drop("purchase_month")
        want = fact.where((F.col("order_purchase_timestamp") >= "2017-11-20 00:00:00")
                          & (F.col("order_purchase_timestamp") < "2018-01-10 00:00:00"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters" in plan and "2017-11" in plan


def test_global_ntile_equals_window_ntile(spark):
    df = spark.range(0, 1003).select(F.col("id").cast("string").alias("k"),
                                     (F.col("id") % 17).alias("v"))
    order = [F.col("v").desc(), F.col("k").asc()]
    ranked = global_row_number(df, order, "rn").withColumn("n", F.lit(1003))
    mine = ranked.select("k", ntile_of("rn", "n", 4).alias("t"))
    ref = df.select("k", F.ntile(4).over(Window.orderBy(*order)).alias("t"))
    assert mine.exceptAll(ref).count() == 0
