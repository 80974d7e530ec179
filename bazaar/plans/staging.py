"""Staging: type the raw exports, one current row per key.

Every staging table keeps one current row per key (the latest landing wins,
see :func:`bazaar.operators.dedup.current_rows`), drops ``ingestion_date``
and converts text to types.  Conversions are strict: text that does not
convert fails the job (``bazaar.plans.audit.raw_cast_quarantine`` finds such
rows beforehand).  Identifiers, names and codes stay the exported strings.
``more`` names further raw columns to keep, such as ``ingestion_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import (blank_to_null, strict_int, strict_money,
                                      strict_timestamp)
from bazaar.operators.dedup import current_rows

ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date",
               "order_estimated_delivery_date"]


def stage_orders(raw_orders: DataFrame, *more: str) -> DataFrame:
    cur = current_rows(raw_orders, ["order_id"], drop_version=not more)
    return cur.select("order_id", "customer_id", "order_status",
                      *[strict_timestamp(c).alias(c) for c in ORDER_TIMES], *more)


def stage_order_items(raw_items: DataFrame, *more: str) -> DataFrame:
    cur = current_rows(raw_items, ["order_id", "order_item_id"], drop_version=not more)
    return cur.select(
        "order_id",
        strict_int("order_item_id").alias("order_item_id"),
        "product_id", "seller_id",
        strict_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        strict_money("price").alias("price"),
        strict_money("freight_value").alias("freight_value"),
        *more,
    )


def stage_order_payments(raw_payments: DataFrame, *more: str) -> DataFrame:
    cur = current_rows(raw_payments, ["order_id", "payment_sequential"], drop_version=not more)
    return cur.select(
        "order_id",
        strict_int("payment_sequential").alias("payment_sequential"),
        "payment_type",
        strict_int("payment_installments").alias("payment_installments"),
        strict_money("payment_value").alias("payment_value"),
        *more,
    )


def stage_order_reviews(raw_reviews: DataFrame, *more: str) -> DataFrame:
    cur = current_rows(raw_reviews, ["review_id", "order_id"], drop_version=not more)
    return cur.select(
        "review_id", "order_id",
        strict_int("review_score").alias("review_score"),
        blank_to_null("review_comment_title").alias("review_comment_title"),
        blank_to_null("review_comment_message").alias("review_comment_message"),
        strict_timestamp("review_creation_date").alias("review_creation_date"),
        strict_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
        *more,
    )


def stage_customers(raw_customers: DataFrame, *more: str) -> DataFrame:
    cur = current_rows(raw_customers, ["customer_id"], drop_version=not more)
    return cur.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                      "customer_city", "customer_state", *more)


def stage_sellers(raw_sellers: DataFrame) -> DataFrame:
    cur = current_rows(raw_sellers, ["seller_id"])
    return cur.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def translate_categories(products: DataFrame, seed: DataFrame,
                         out_col: str = "product_category_name_english") -> DataFrame:
    """Attach the English category of each product, falling back to its own name.

    A left join on the exact name (case and spaces matter); the seed is unique
    by name, so no product row is multiplied.  A null name stays null.  The
    seed is a small lookup and the planner broadcasts it by its measured size.
    """
    s = seed.select(F.col("product_category_name").alias("__seed_name"),
                    F.col("product_category_name_english").alias("__seed_english"))
    joined = products.join(s, products["product_category_name"] == s["__seed_name"], "left")
    return joined.withColumn(
        out_col, F.coalesce(F.col("__seed_english"), F.col("product_category_name"))
    ).drop("__seed_name", "__seed_english")


def stage_products(raw_products: DataFrame, seed: DataFrame) -> DataFrame:
    cur = current_rows(raw_products, ["product_id"])
    typed = cur.select(
        "product_id", "product_category_name",
        *[strict_int(c, blank_is_null=True).alias(c) for c in
          ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]],
    )
    out = translate_categories(typed, seed)
    return out.select("product_id", "product_category_name", "product_category_name_english",
                      "product_weight_g", "product_length_cm", "product_height_cm",
                      "product_width_cm")
