"""Planted violations for the data checks, and accuracy of the approximate reports.

Rows built here are made up for the tests.
"""

import math
import os

from pyspark.sql import functions as F

from bazaar.operators import quality as q
from bazaar.plans import approx, audit, quality
from bazaar.plans.lake import Lake
from bazaar.sources.raw import raw_schema


def raw(spark, table, rows):
    return spark.createDataFrame(rows, raw_schema(table))


def test_quarantine_finds_each_bad_value(spark):
    items = raw(spark, "raw_order_items", [
        ("o1", "1.0", "p", "s", "", "10.00", "1.00", "d"),        # fractional item id
        ("o2", "1", "p", "s", "2017-02-30 00:00:00", "", "1", "d"),  # bad date, blank price
        ("o3", "2", "p", "s", None, "12.345", "abc", "d"),       # extra decimals, text
        ("o4", "3", "p", "s", "2017-01-01", "99999999.99", None, "d")])  # all fine
    bad = {(r["column_name"], r["raw_value"]) for r in
           audit.conversion_failures(items, "raw_order_items").collect()}
    assert bad == {("order_item_id", "1.0"), ("shipping_limit_date", "2017-02-30 00:00:00"),
                   ("price", ""), ("price", "12.345"), ("freight_value", "abc")}
    good, rejected = audit.split_convertible(items, "raw_order_items")
    assert [r["order_id"] for r in good.collect()] == ["o4"]
    assert rejected.where(F.col("reason").contains("price")).count() == 2


def test_checks_find_planted_violations(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), (None, -1, "y"), ("b", 3, "Z")],
                               "k string, v int, s string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert q.not_null(df, "k").count() == 1
    assert [r["value"] for r in q.unique(df, "k").collect()] == ["a"]
    assert q.relationships(df, "k", parent, "k").count() == 1      # "b"; null passes
    assert {r["value"] for r in q.accepted_values(df, "s", ["x", "y"]).collect()} == {"Z"}
    assert q.accepted_range(df, "v", 0).count() == 1
    dup = spark.createDataFrame([(None, "1"), (None, "1"), ("o", None)], "a string, b string")
    assert q.unique_combination(dup, ["a", "b"]).count() == 1      # nulls group together


def test_freshness_thresholds(spark):
    newest = "2018-10-01 00:00:00"
    orders = raw(spark, "raw_orders", [("o1", "c", "delivered", newest, None, None, None, None, "d"),
                                       ("o2", "c", "delivered", "", None, None, None, None, "d")])
    def status(as_of):
        return audit.freshness(orders, as_of).first()["status"]
    assert status("2018-10-02 12:00:00") == "pass"          # 36 h
    assert status("2018-10-02 13:00:00") == "warn"          # 37 h
    assert status("2018-10-04 01:00:00") == "error"         # 73 h
    empty = raw(spark, "raw_orders", [("o1", "c", "x", "", None, None, None, None, "d")])
    assert audit.freshness(empty, "2018-10-02 00:00:00").first()["status"] == "error"


def test_approximate_reports_within_bounds(spark, data_dir):
    src = os.path.join(data_dir, "sf0.1")
    lake = Lake(spark, src)
    buyers = approx.approx_distinct_buyers_monthly(spark, src)
    exact = (lake.stg_orders.join(lake.stg_customers, "customer_id")
             .where(F.col("customer_unique_id").isNotNull()
                    & F.col("order_purchase_timestamp").isNotNull())
             .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month"))
             .agg(F.count_distinct("customer_unique_id").alias("n")))
    j = buyers.join(exact, "year_month")
    assert j.count() == buyers.count()
    assert j.where(F.abs(F.col("approx_buyers") - F.col("n")) > 0.05 * F.col("n")).count() == 0

    hh = {r["seller_id"]: r["est_items"] for r in approx.approx_seller_heavy_hitters(spark, src).collect()}
    items = lake.raw("raw_order_items")
    n = items.count()
    true = {r["seller_id"]: r["count"] for r in items.groupBy("seller_id").count().collect()}
    assert all(c >= 0.009 * n for c in (true[s] for s in hh))
    assert all(s in hh for s, c in true.items() if c >= 0.01 * n)
    assert all(abs(hh[s] - true[s]) <= 0.001 * n for s in hh)


def test_quantiles_within_rank_tolerance(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    got = {r["customer_state"]: r for r in
           approx.approx_delivery_days_quantiles(spark, src).collect()}
    fact = Lake(spark, src).fct_orders.where(F.col("delivery_days").isNotNull())
    for state, r in got.items():
        cond = F.col("customer_state").isNull() if state is None else F.col("customer_state") == state
        days = sorted(x[0] for x in fact.where(cond).select("delivery_days").collect())
        n = len(days)
        assert n == r["delivered_orders"]
        for p, value in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(round(p * n, 9))
            ranks = [i + 1 for i, v in enumerate(days) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_gate_publishes_only_passing_lineages(spark, data_dir, tmp_path):
    lake = Lake(spark, os.path.join(data_dir, "sf0.01"))
    rows, published = quality.gated_build(spark, lake, str(tmp_path), "2018-11-01 00:00:00")
    assert len(rows) == 37
    failed = {r["table_name"] for r in rows if r["status"] == "fail"}
    blocked = quality.blocked_tables(failed)
    assert set(published) == {n for layer in quality.LAYERS for n in layer} - blocked
    assert "stg_orders" in failed and "fct_orders" not in published
    assert "dim_products" in published and "stg_products" in published
    assert not (tmp_path / "fct_orders").exists() and (tmp_path / "dim_products").exists()
