"""Business reports over the star schema.

Every report is a grouped aggregate over the facts and dimensions, planned as
partial aggregation before the shuffle, so hot groups (a seller with a tenth
of all items, a state with two thirds of all buyers) are combined inside each
map task.  Distinct counts use Spark's exact expand-and-aggregate plan, which
first shuffles by (group, value) and so also spreads a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import is_live, rounded_ratio, year_month
from bazaar.plans.lake import Lake
from bazaar.session import checkpoint_root


def live_items(fct_order_items: DataFrame) -> DataFrame:
    """Item fact rows of live orders (status set, not canceled or unavailable)."""
    return fct_order_items.where(is_live("order_status"))


def seller_monthly(fct_order_items: DataFrame) -> DataFrame:
    items = live_items(fct_order_items)
    return items.groupBy("seller_id", year_month("order_purchase_timestamp").alias("year_month")) \
        .agg(F.count(F.lit(1)).alias("item_count"),
             F.count_distinct("order_id").alias("order_count"),
             F.sum("item_total_value").cast("decimal(21,2)").alias("gmv"))


def seller_monthly_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live items, orders and GMV per seller and month."""
    return seller_monthly(Lake(spark, source_dir).fct_order_items)


def category_monthly_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live items, orders and GMV per English category and month."""
    lake = Lake(spark, source_dir)
    items = live_items(lake.fct_order_items).join(
        lake.dim_products.select("product_id", "product_category"), "product_id", "left")
    return items.groupBy("product_category",
                         year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("item_total_value").cast("decimal(21,2)").alias("gmv"))


def top_sellers(fct_order_items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest live GMV, ties by seller id; ranked 1..n.

    The limit is the report itself: Spark plans it as a per-task top-n
    followed by a final top-n, so only n rows per task reach the driver side.
    """
    per_seller = live_items(fct_order_items).groupBy("seller_id").agg(
        F.sum("item_total_value").cast("decimal(21,2)").alias("gmv"),
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("order_id").alias("order_count"))
    top = per_seller.orderBy(F.col("gmv").desc_nulls_last(),
                             F.col("seller_id").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("gmv").desc_nulls_last(), F.col("seller_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "seller_id", "gmv", "item_count", "order_count")


def top_sellers_by_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the highest live GMV, ranked."""
    return top_sellers(Lake(spark, source_dir).fct_order_items)


def state_monthly_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and GMV per buyer state and month."""
    f = Lake(spark, source_dir).buyer_measures
    return f.groupBy("customer_state",
                     year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("gmv").alias("gmv"))


def payment_type_monthly_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and payment type: rows, value and share of the month's value."""
    lake = Lake(spark, source_dir)
    orders = lake.stg_orders.select(
        "order_id", year_month("order_purchase_timestamp").alias("year_month"))
    pays = lake.stg_order_payments.join(orders, "order_id", "inner")
    mix = pays.groupBy("year_month", "payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").alias("payment_value"))
    # One row per (month, type): the month total is a window over few rows.
    month_total = F.sum("payment_value").over(Window.partitionBy("year_month"))
    return mix.withColumn("__month_total", month_total).select(
        "year_month", "payment_type", "payment_count", "payment_value",
        rounded_ratio("payment_value", "__month_total", input_scale=2).alias("value_share"))


def review_score_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average review score of late, on-time and undelivered orders."""
    f = Lake(spark, source_dir).fct_orders.where(F.col("review_score").isNotNull())
    return f.groupBy("is_late_delivery").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("low_score_orders"))


def _person_orders(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.where(F.col("customer_unique_id").isNotNull()
                            & F.col("order_purchase_timestamp").isNotNull())


def repeat_buyer_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's buyers whose first purchase month is earlier."""
    f = _person_orders(Lake(spark, source_dir).buyer_measures)
    months = f.select("customer_unique_id",
                      year_month("order_purchase_timestamp").alias("year_month")).distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("year_month").alias("first_month"))
    j = months.join(first, "customer_unique_id")
    agg = j.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("first_month") < F.col("year_month")).alias("repeat_buyers"))
    return agg.select("year_month", "buyers", "repeat_buyers",
                      rounded_ratio("repeat_buyers", "buyers").alias("repeat_rate"))


def delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery-time statistics and late orders per buyer state."""
    f = Lake(spark, source_dir).buyer_measures.where(F.col("delivery_days").isNotNull())
    return f.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_days"),
        F.min("delivery_days").alias("min_days"),
        F.max("delivery_days").alias("max_days"),
        F.count_if(F.col("is_late_delivery")).alias("late_orders"))


def order_status_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and status."""
    o = Lake(spark, source_dir).stg_orders
    return o.groupBy(year_month("order_purchase_timestamp").alias("year_month"),
                     "order_status").agg(F.count(F.lit(1)).alias("order_count"))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: orders, first and last purchase, GMV and states."""
    f = Lake(spark, source_dir).buyer_measures.where(F.col("customer_unique_id").isNotNull())
    return f.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.sum("gmv").alias("total_gmv"),
        F.count_distinct("customer_state").alias("distinct_states"))


def customer_segments_ntile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons cut into four spending segments by total GMV (1 = highest).

    Tiles need each person's global rank.  Instead of one window over all
    persons in a single task, the rank is computed from a range-partitioned
    sort: each partition counts its rows, a running total over those counts
    (one row per partition) gives every partition its offset, and the tile
    follows from the global row number exactly as ``ntile(4)`` defines it.
    """
    f = Lake(spark, source_dir).buyer_measures.where(F.col("customer_unique_id").isNotNull())
    persons = f.groupBy("customer_unique_id").agg(
        F.sum("gmv").alias("total_gmv"), F.count(F.lit(1)).alias("order_count"))
    ranked = global_row_number(persons, [F.col("total_gmv").desc_nulls_last(),
                                         F.col("customer_unique_id").asc()], "__rn")
    total = persons.select(F.count(F.lit(1))).scalar()
    return ranked.withColumn("__n", total).select(
        "customer_unique_id", "total_gmv", "order_count",
        ntile_of("__rn", "__n", 4).alias("segment"))


def ntile_of(rn: str, n: str, tiles: int):
    """Tile of 1-based row ``rn`` among ``n`` rows, larger tiles first (as ntile)."""
    r, c = F.col(rn), F.col(n)
    base = (c / F.lit(tiles)).cast("bigint")
    rem = c - base * F.lit(tiles)
    big = rem * (base + F.lit(1))
    return F.when(r <= big, ((r - F.lit(1)) / (base + F.lit(1))).cast("bigint") + F.lit(1)) \
        .otherwise(rem + ((r - big - F.lit(1)) / F.greatest(base, F.lit(1))).cast("bigint")
                   + F.lit(1)).cast("int")


def global_row_number(df: DataFrame, order, out: str) -> DataFrame:
    """1-based position of each row in a total order, without a single-task window.

    Rows are range-partitioned and sorted by ``order`` and checkpointed to
    the shared folder (range bounds come from a sample, so the layout must
    be fixed before it is read twice).  Within a partition the position
    comes from ``monotonically_increasing_id``; each partition's row count
    is aggregated (one row per partition) and its running total is joined
    back as that partition's offset.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part = sorted_df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id()
        - F.shiftleft(F.col("__pid").cast("bigint"), 33) + F.lit(1))
    local = part
    counts = part.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select("__pid", (F.sum("__cnt").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    j = local.join(offsets, "__pid")
    return j.withColumn(out, F.col("__local") + F.coalesce(F.col("__off"), F.lit(0))) \
        .drop("__pid", "__local", "__off")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons of each first-purchase month active in each later month."""
    f = _person_orders(Lake(spark, source_dir).buyer_measures)
    months = f.select("customer_unique_id",
                      F.date_trunc("month", "order_purchase_timestamp").alias("m")).distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    j = months.join(first, "customer_unique_id")
    j = j.withColumn("months_since", (F.months_between("m", "cohort")).cast("int"))
    active = j.groupBy("cohort", "months_since").agg(
        F.count(F.lit(1)).alias("active_persons"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, "cohort")
    return out.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
                      "active_persons", "cohort_size")


def seller_customer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, orders and value between seller and buyer states."""
    lake = Lake(spark, source_dir)
    items = (lake.fct_order_items
             .join(lake.dim_sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .join(lake.stg_customers.select("customer_id", "customer_state"), "customer_id",
                   "left"))
    return items.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("item_total_value").cast("decimal(21,2)").alias("value"))


def late_rate_by_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share of delivered orders per seller state, one count per (order, state)."""
    lake = Lake(spark, source_dir)
    pairs = (lake.fct_order_items.select("order_id", "seller_id")
             .join(lake.dim_sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .select("order_id", "seller_state").distinct())
    flags = lake.order_measures.where(F.col("is_late_delivery").isNotNull()) \
        .select("order_id", "is_late_delivery")
    j = pairs.join(flags, "order_id")
    agg = j.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_late_delivery")).alias("late_orders"))
    return agg.select("seller_state", "delivered_orders", "late_orders",
                      rounded_ratio("late_orders", "delivered_orders").alias("late_rate"))


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price per English category."""
    lake = Lake(spark, source_dir)
    items = lake.stg_order_items.join(
        lake.dim_products.select("product_id", "product_category"), "product_id", "left")
    agg = items.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"))
    return agg.select("product_category", "item_count", "total_price", "total_freight",
                      rounded_ratio("total_freight", "total_price", input_scale=2)
                      .alias("freight_ratio"))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and average GMV per number of items in the order."""
    f = Lake(spark, source_dir).order_measures
    return f.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg(F.col("gmv").cast("double")).alias("avg_gmv"))


def review_answer_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from review creation to answer, per score."""
    r = Lake(spark, source_dir).stg_order_reviews.where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    lag = F.timestamp_diff("SECOND", F.col("review_creation_date"),
                           F.col("review_answer_timestamp")).cast("double") / F.lit(3600.0)
    return r.withColumn("__lag", lag).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("__lag").alias("avg_lag_hours"),
        F.max("__lag").alias("max_lag_hours"))


def installment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and value per payment type and installment count."""
    p = Lake(spark, source_dir).stg_order_payments
    return p.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").alias("payment_value"))


def zip_prefix_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean coordinates and most frequent state of each zip prefix.

    The dominant state is found from (prefix, state) counts, which are
    pre-aggregated, so a prefix with millions of points costs one row per
    state after the first shuffle.
    """
    g = Lake(spark, source_dir).raw("raw_geolocation")
    zip_col = "geolocation_zip_code_prefix"
    coords = g.groupBy(zip_col).agg(
        F.count(F.lit(1)).alias("point_count"),
        F.avg(F.col("geolocation_lat").try_cast("double")).alias("avg_lat"),
        F.avg(F.col("geolocation_lng").try_cast("double")).alias("avg_lng"))
    states = (g.where(F.col("geolocation_state").isNotNull())
              .groupBy(zip_col, "geolocation_state").agg(F.count(F.lit(1)).alias("__n")))
    top = states.groupBy(zip_col).agg(
        F.min_by("geolocation_state",
                 F.struct(-F.col("__n"), F.col("geolocation_state"))).alias("state"))
    return coords.join(top, zip_col, "left").select(
        zip_col, "point_count", "avg_lat", "avg_lng", "state")


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller, over live items: orders, items, GMV, late-delivery rate, average review.

    Item measures aggregate the item rows; order measures (lateness, review)
    aggregate the distinct (seller, order) pairs so an order counts once per
    seller however many of its items the seller shipped.  The two aggregates
    are joined null-safely, so a missing seller id is reported like any other.
    """
    lake = Lake(spark, source_dir)
    items = live_items(lake.fct_order_items)
    per_item = items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("item_total_value").cast("decimal(21,2)").alias("gmv"))
    pairs = items.select("seller_id", "order_id").distinct().join(
        lake.fct_orders.select("order_id", "is_late_delivery", "review_score"), "order_id", "left")
    per_order = pairs.groupBy(F.col("seller_id").alias("__sid")).agg(
        F.count_if(F.col("is_late_delivery").isNotNull()).alias("__delivered"),
        F.count_if(F.col("is_late_delivery")).alias("__late"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))
    j = per_item.join(per_order, F.col("seller_id").eqNullSafe(F.col("__sid")), "left")
    return j.select("seller_id", "order_count", "item_count", "gmv",
                    rounded_ratio("__late", "__delivered").alias("late_rate"),
                    "avg_review_score")


def fulfilment_stage_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average hours of each fulfilment stage per purchase month.

    Stages: purchase to approval, approval to hand-over to the carrier,
    carrier to customer delivery; plus the mean of delivery minus the
    estimate in days (negative when early).  Each mean skips orders missing
    either end of its stage.
    """
    o = Lake(spark, source_dir).stg_orders

    def hours(a, b):
        return (F.timestamp_diff("SECOND", F.col(a), F.col(b)).cast("double") / F.lit(3600.0))

    return o.groupBy(year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(hours("order_purchase_timestamp", "order_approved_at")).alias("avg_approval_hours"),
        F.avg(hours("order_approved_at", "order_delivered_carrier_date")).alias("avg_handover_hours"),
        F.avg(hours("order_delivered_carrier_date", "order_delivered_customer_date"))
        .alias("avg_transit_hours"),
        F.avg(hours("order_estimated_delivery_date", "order_delivered_customer_date")
              / F.lit(24.0)).alias("avg_days_vs_estimate"))
