"""Properties checked against plain-Python brute force on generated rows.

Generated rows are made up for the tests.
"""

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.functions.columns import rounded_ratio
from bazaar.operators.dedup import current_rows
from bazaar.plans import mart
from bazaar.plans.audit import day_orders
from bazaar.plans.lake import Lake
from bazaar.sources.raw import read_raw

money = st.integers(min_value=-10**12, max_value=10**12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(money, money.filter(lambda d: d != 0)), min_size=1, max_size=200))
def test_rounded_ratio_is_exact(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(31,2), d decimal(31,2)")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", input_scale=2, precision=30))
           .collect()]
    for (n, d), g in zip(rows, got):
        magnitude = (abs(n) / abs(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        want = magnitude if (n < 0) == (d < 0) else -magnitude
        assert g == want, (n, d, g, want)


keys = st.sampled_from(["a", "b", "c", None])
days = st.sampled_from(["2017-01-01", "2017-01-02", "2017-01-03"])
vals = st.sampled_from(["x", "y", "", None])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(keys, days, vals, vals), min_size=1, max_size=60))
def test_current_rows_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, ingestion_date string, v string, w string")
    def nulls_last(t):
        return tuple((x is None, x or "") for x in t)

    got = sorted((tuple(r) for r in current_rows(df, ["k"]).collect()), key=nulls_last)

    def sort_key(r):
        # Greatest day first, then other columns ascending with nulls last.
        return ([-ord(ch) for ch in r[1]], [(x is None, x or "") for x in r[2:]])

    want = []
    for k in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == k), key=sort_key)
        want.append((k, group[0][2], group[0][3]))
    assert got == sorted(want, key=nulls_last)


def test_day_slices_partition_dated_orders(spark, data_dir):
    orders = read_raw(spark, os.path.join(data_dir, "odd"), "raw_orders")
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()
                         & (F.col("order_purchase_timestamp") != ""))
    days = [r[0] for r in dated.select(F.substring("order_purchase_timestamp", 1, 10))
            .distinct().limit(5).collect()]
    slices = [day_orders(orders, d) for d in days]
    total = sum(s.count() for s in slices)
    assert total == dated.where(F.substring("order_purchase_timestamp", 1, 10).isin(days)).count()
    per_day = dated.groupBy(F.substring("order_purchase_timestamp", 1, 10)).count()
    assert per_day.agg(F.sum("count")).first()[0] == dated.count()


def test_last_running_total_equals_fact_total(spark, data_dir):
    lake = Lake(spark, os.path.join(data_dir, "odd"))
    report = mart.monthly_report(lake.fct_orders).collect()
    assert report[-1]["gmv_cumulative"] == lake.fct_orders.agg(F.sum("gmv")).first()[0]
    assert report[-1]["year_month"] is None or report[-1]["year_month"] >= report[0]["year_month"]
