"""Approximate reports: distinct counts, quantiles and heavy hitters.

Sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary
behind ``percentile_approx``) merge map-side, so each task ships a fixed-size
sketch per group instead of the group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import year_month
from bazaar.plans.lake import Lake

# Relative standard deviation asked of the distinct-count sketches: 1%
# keeps every group well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_buyers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and approximate distinct persons buying, per purchase month."""
    lake = Lake(spark, source_dir)
    j = lake.stg_orders.join(lake.stg_customers.select("customer_id", "customer_unique_id"),
                             "customer_id")
    j = j.where(F.col("customer_unique_id").isNotNull()
                & F.col("order_purchase_timestamp").isNotNull())
    return j.groupBy(year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_buyers"))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per buyer state."""
    f = Lake(spark, source_dir).fct_orders.where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = f.groupBy("customer_state").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                          q.alias("__q"))
    return agg.select("customer_state", "delivered_orders",
                      F.col("__q")[0].cast("bigint").alias("p50_days"),
                      F.col("__q")[1].cast("bigint").alias("p90_days"))


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with their counts.

    The per-value count is a partial/final aggregate (each task ships one row
    per value it saw), so the counts are exact at the cost of a sketch; the
    total is a scalar subquery over the same scan.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("est_items"))
    return counts.where(F.col("est_items") >= total * F.lit(share))


def approx_seller_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers holding at least 1% of all order-item rows, with their row counts."""
    items = Lake(spark, source_dir).raw("raw_order_items").select("seller_id")
    return heavy_hitters(items, "seller_id", 0.01)


def approx_distinct_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items and approximate distinct products sold, per English category."""
    lake = Lake(spark, source_dir)
    items = lake.stg_order_items.join(
        lake.dim_products.select("product_id", "product_category"), "product_id", "left")
    return items.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.approx_count_distinct("product_id", DISTINCT_RSD).alias("approx_products"))
