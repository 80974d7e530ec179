"""Order-grain intermediates: items, payments and reviews reduced to one row per order.

Aggregating before the fact join keeps the join one-to-one, so the order fact
never fans out.  Each aggregate is hash-partitioned by ``order_id``, the key
the fact joins on, so those joins add no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.dedup import first_per_group


def summarise_items(stg_items: DataFrame) -> DataFrame:
    """Per order: lines, exact distinct products and sellers, price, freight, total.

    ``total_order_value`` is sum(price) + sum(freight): null when either sum
    is null, which is not the same as summing per-line totals.  Exact distinct
    counts run through Spark's expand-and-aggregate plan, which shuffles by
    (order, id) first, so a huge order group is spread over many tasks.
    """
    agg = stg_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("product_id").alias("distinct_product_count"),
        F.count_distinct("seller_id").alias("distinct_seller_count"),
        F.sum("price").alias("total_item_price"),
        F.sum("freight_value").alias("total_freight_value"),
    )
    return agg.withColumn("total_order_value",
                          (F.col("total_item_price") + F.col("total_freight_value"))
                          .cast("decimal(21,2)"))


def summarise_payments(stg_payments: DataFrame) -> DataFrame:
    """Per order: total paid, most installments, row count and main payment type.

    The main type is that of the largest single non-null payment, ties going
    to the lowest ``payment_sequential``; null when every value is null.
    """
    rank_key = F.when(F.col("payment_value").isNotNull(),
                      F.struct(F.col("payment_value"), (-F.col("payment_sequential")).alias("s")))
    return stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max_by("payment_type", rank_key).alias("primary_payment_type"),
    )


def newest_reviews(stg_reviews: DataFrame) -> DataFrame:
    """The newest review of each order; undated reviews rank last, ties to the smallest id."""
    top = first_per_group(stg_reviews, ["order_id"],
                          [F.col("review_creation_date").desc_nulls_last(),
                           F.col("review_id").asc_nulls_last()])
    return top.select("order_id", "review_id", "review_score", "review_creation_date")
