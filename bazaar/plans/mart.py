"""The monthly revenue report over the order fact.

The rollup is a partial/final hash aggregate by purchase month, so only one
row per month and map task crosses the network.  The running total and the
month-over-month growth are windows over that rollup, which holds one row per
calendar month: a single unpartitioned window over a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import rounded_ratio, year_month

MART_COLUMNS = ["year_month", "gmv", "order_count", "canceled_orders", "late_orders",
                "cancel_rate", "late_rate", "gmv_cumulative", "gmv_prev_month",
                "gmv_mom_growth"]


def monthly_rollup(fct_orders: DataFrame) -> DataFrame:
    """Per purchase month: GMV, all orders, canceled orders and late orders."""
    return fct_orders.groupBy(year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.sum("gmv").alias("gmv"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("order_status") == F.lit("canceled")).alias("canceled_orders"),
        F.count_if(F.col("is_late_delivery")).alias("late_orders"),
    )


def with_rates(rollup: DataFrame) -> DataFrame:
    """Cancel and late rates over all of the month's orders, exact to 4 places."""
    return rollup.select(
        "*",
        rounded_ratio("canceled_orders", "order_count").alias("cancel_rate"),
        rounded_ratio("late_orders", "order_count").alias("late_rate"),
    )


def _month_order() -> Window:
    return Window.orderBy(F.col("year_month").asc_nulls_last())


def with_running_total(rollup: DataFrame) -> DataFrame:
    w = _month_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rollup.withColumn("gmv_cumulative", F.sum("gmv").over(w))


def with_growth(rollup: DataFrame) -> DataFrame:
    """Previous listed month's GMV and the exact growth against it."""
    prev = rollup.withColumn("gmv_prev_month", F.lag("gmv").over(_month_order()))
    return prev.withColumn(
        "gmv_mom_growth",
        rounded_ratio("gmv - gmv_prev_month", "gmv_prev_month", input_scale=2, precision=12))


def monthly_report(fct_orders: DataFrame) -> DataFrame:
    """Rollup, rates, running total and growth, sorted by month (null month last)."""
    r = with_growth(with_running_total(with_rates(monthly_rollup(fct_orders))))
    return r.select(*MART_COLUMNS).orderBy(F.col("year_month").asc_nulls_last())
