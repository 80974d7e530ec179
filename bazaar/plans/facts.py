"""The star schema: order and item facts, product, seller and calendar dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import late_delivery_flag, order_gmv, whole_days_between

ORDER_FACT_COLUMNS = [
    "order_id", "customer_unique_id", "customer_state", "order_status",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
    "order_estimated_delivery_date", "gmv", "item_count", "total_item_price",
    "total_freight_value", "total_payment_value", "max_installments",
    "primary_payment_type", "review_score", "is_late_delivery", "delivery_days",
]

ITEM_FACT_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "customer_id",
    "order_status", "order_purchase_timestamp", "price", "freight_value",
    "item_total_value",
]


def build_order_fact(stg_orders: DataFrame, items_agg: DataFrame, payments_agg: DataFrame,
                     reviews: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """One row per staged order, whether or not anything else matches it.

    Item totals default to 0, payment and review columns stay null when
    absent, and the state is the buyer row's own.  The three order-keyed
    joins share the ``order_id`` partitioning of their inputs; only the
    customer lookup re-shuffles, by ``customer_id``.
    """
    items = items_agg.select("order_id", "item_count", "total_item_price",
                             "total_freight_value", "total_order_value")
    pays = payments_agg.select("order_id", "total_payment_value", "max_installments",
                               "primary_payment_type")
    revs = reviews.select("order_id", "review_score")
    cust = stg_customers.select("customer_id", "customer_unique_id", "customer_state")
    j = (stg_orders.join(items, "order_id", "left")
         .join(pays, "order_id", "left")
         .join(revs, "order_id", "left")
         .join(cust, "customer_id", "left"))
    return j.select(
        "order_id", "customer_unique_id", "customer_state", "order_status",
        "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
        "order_estimated_delivery_date",
        order_gmv("order_status", "total_order_value").alias("gmv"),
        F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
        F.coalesce("total_item_price", F.lit(0).cast("decimal(20,2)"))
         .cast("decimal(20,2)").alias("total_item_price"),
        F.coalesce("total_freight_value", F.lit(0).cast("decimal(20,2)"))
         .cast("decimal(20,2)").alias("total_freight_value"),
        "total_payment_value", "max_installments", "primary_payment_type", "review_score",
        late_delivery_flag("order_delivered_customer_date",
                           "order_estimated_delivery_date").alias("is_late_delivery"),
        whole_days_between("order_purchase_timestamp",
                           "order_delivered_customer_date").alias("delivery_days"),
    )


def buyer_measures(stg_orders: DataFrame, items_agg: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """The order measures with the buyer's person and state."""
    buyers = stg_customers.select("customer_id", "customer_unique_id", "customer_state")
    return order_measures(stg_orders, items_agg, "customer_id").join(buyers, "customer_id", "left").drop("customer_id")


def order_measures(stg_orders: DataFrame, items_agg: DataFrame, *more: str) -> DataFrame:
    """Status, times, GMV, item count, lateness and delivery days per staged order.

    ``more`` names further columns of the staged orders to keep.
    """
    items = items_agg.select("order_id", "item_count", "total_order_value")
    j = stg_orders.join(items, "order_id", "left")
    return j.select(
        "order_id", *more, "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        order_gmv("order_status", "total_order_value").alias("gmv"),
        F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
        late_delivery_flag("order_delivered_customer_date",
                           "order_estimated_delivery_date").alias("is_late_delivery"),
        whole_days_between("order_purchase_timestamp",
                           "order_delivered_customer_date").alias("delivery_days"),
    )


def build_item_fact(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Items of known orders with the order's buyer, status and purchase time.

    Orphan items drop out (inner join); canceled orders keep their values.
    """
    orders = stg_orders.select("order_id", "customer_id", "order_status",
                               "order_purchase_timestamp")
    j = stg_items.join(orders, "order_id", "inner")
    return j.select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id",
        "order_status", "order_purchase_timestamp", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).cast("decimal(11,2)").alias("item_total_value"),
    )


def build_dim_products(stg_products: DataFrame) -> DataFrame:
    return stg_products.select(
        "product_id", "product_category_name",
        F.col("product_category_name_english").alias("product_category"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def build_dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    return stg_sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def order_date_bounds(stg_orders: DataFrame) -> DataFrame:
    """One row: dates of the first and last purchase (both null without purchases)."""
    ts = F.col("order_purchase_timestamp")
    return stg_orders.agg(F.min(ts).cast("date").alias("start_date"),
                          F.max(ts).cast("date").alias("end_date"))


def build_dim_dates(stg_orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase date, gaps included.

    The day list comes from one aggregate row and is bounded by the calendar,
    not by the data volume.  ``day_of_week`` is ISO: Monday 1 to Sunday 7.
    """
    bounds = order_date_bounds(stg_orders)
    days = bounds.select(
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY")))
        .alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        (F.weekday(d) + 1).cast("bigint").alias("day_of_week"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.quarter(d).cast("bigint").alias("quarter"),
    )
