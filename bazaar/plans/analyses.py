"""Analyses across orders: payments against items, products bought together, delivery by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import late_delivery_flag, rounded_ratio, whole_days_between
from bazaar.plans.lake import Lake
from bazaar.plans.reports import live_items, zip_prefix_centroids

EARTH_RADIUS_KM = 6371
BASKET_BLOCK = 200         # products of one basket that are paired in one row
DISTANCE_STEP_KM = 100


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from the value of their items, by even one cent, with the difference."""
    lake = Lake(spark, source_dir)
    nothing = F.lit(0).cast("decimal(21,2)")
    difference = F.coalesce("total_payment_value", nothing) - F.coalesce("total_order_value", nothing)
    both = (lake.int_order_items_agg.select("order_id", "total_order_value")
            .join(lake.int_order_payments_agg.select("order_id", "total_payment_value"), "order_id", "full")
            .withColumn("difference", difference.cast("decimal(22,2)")).where("difference <> 0"))
    return (both.join(lake.stg_orders.select("order_id", "order_status"), "order_id", "left")
            .select("order_id", "order_status", "total_order_value", "total_payment_value", "difference"))


# products bought together ---------------------------------------------------------

def basket_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """``product_a`` < ``product_b`` once for every basket that holds both.

    ``baskets`` has distinct (order_id, product_id) rows.  A basket of more than
    ``block`` products is dealt by hash into blocks of about that size, and every two
    of its blocks meet in a task of their own, so no task pairs a whole huge basket.
    """
    large = (baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
             .select("order_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    dealt = (baskets.join(large, "order_id", "left")
             .withColumn("block", F.coalesce(F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"), F.lit(0))))
    groups = dealt.groupBy("order_id", "block").agg(F.collect_list("product_id").alias("products"),
                                                    F.first("blocks").alias("blocks"))

    def pairs(rows: DataFrame, left: str, right: str) -> DataFrame:
        one = rows.select(F.explode(left).alias("x"), right)
        two = one.select("x", F.explode(right).alias("y"))
        return two.select(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))

    within = pairs(groups.select("products", F.col("products").alias("others")), "products", "others")
    # Each block goes to every other block's meeting; the lower number is the left side.
    meetings = (groups.where("blocks is not null")
                .select("order_id", "block", "products", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
                .where("other <> block")
                .groupBy("order_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
                .agg(F.min_by("products", "block").alias("products"), F.max_by("products", "block").alias("others"),
                     F.count(F.lit(1)).alias("sides")).where("sides = 2"))
    # Within a block both orders of a pair come out, and each product with itself.
    return (within.where("product_a < product_b").groupBy("product_a", "product_b").agg((F.count(F.lit(1)) / 2).alias("n"))
            .unionByName(pairs(meetings, "products", "others").groupBy("product_a", "product_b")
                         .agg(F.count(F.lit(1)).cast("double").alias("n")))
            .groupBy("product_a", "product_b").agg(F.sum("n").cast("bigint").alias("orders_together")))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products with their baskets together and alone, and the lift over chance."""
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select(F.count_distinct("order_id")).scalar()
    return (basket_pairs(baskets)
            .join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    ((F.col("orders_together") * total).cast("double") / (F.col("orders_a") * F.col("orders_b")))
                    .alias("lift")))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every two products that share an order, and how much more often than by chance."""
    items = live_items(Lake(spark, source_dir).fct_order_items)
    return bought_together(items.where("product_id is not null").select("order_id", "product_id").distinct())


# delivery by distance -------------------------------------------------------------

def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Distance of two points given in degrees, on a sphere (haversine formula); null without both points."""
    half = [F.sin(F.radians(F.col(b) - F.col(a)) / 2) for a, b in ((lat_a, lat_b), (lng_a, lng_b))]
    chord = half[0] * half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))     # rounding may exceed 1


def delivery_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight, delivery days and lateness of shipments per 100 km between seller and buyer.

    A shipment is everything one seller sends for one order.
    """
    lake = Lake(spark, source_dir)
    shipments = lake.fct_order_items.groupBy("order_id", "seller_id", "customer_id").agg(F.sum("freight_value").alias("freight"))
    orders = lake.stg_orders.select(
        "order_id",
        late_delivery_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("late"),
        whole_days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))
    points = zip_prefix_centroids(spark, source_dir)

    def places(table: DataFrame, key: str, prefix: str, side: str) -> DataFrame:
        at = points.select(F.col("geolocation_zip_code_prefix").alias(prefix), F.col("avg_lat").alias(f"{side}_lat"),
                           F.col("avg_lng").alias(f"{side}_lng"))
        return table.select(key, prefix).join(at, prefix).drop(prefix)

    km = great_circle_km("seller_lat", "seller_lng", "buyer_lat", "buyer_lng")
    placed = (shipments.join(orders, "order_id")
              .join(places(lake.dim_sellers, "seller_id", "seller_zip_code_prefix", "seller"), "seller_id", "left")
              .join(places(lake.stg_customers, "customer_id", "customer_zip_code_prefix", "buyer"), "customer_id", "left")
              .withColumn("distance_from_km", (F.floor(km / DISTANCE_STEP_KM) * DISTANCE_STEP_KM).cast("int")))
    return (placed.groupBy("distance_from_km").agg(
                F.count(F.lit(1)).alias("shipments"),
                F.try_divide(F.sum("freight").cast("double"), F.count("freight")).alias("avg_freight"),
                F.count("late").alias("delivered"), F.avg("days").alias("avg_delivery_days"),
                F.count_if("late").alias("n_late"))
            .withColumn("late_rate", rounded_ratio("n_late", "delivered")).drop("n_late"))
