"""Lazy access to every model over one raw source.

A :class:`Lake` reads the raw tables of a folder and exposes each staging,
intermediate and mart model as a DataFrame built on first use.  Nothing is
computed until an action runs; a model used twice in one plan is one
subtree, and Spark reuses its shuffles.

``ingested_before`` / ``ingested_through`` restrict every raw table to rows
landed before (or on) a date, which is how an earlier state of the lake is
rebuilt.  The filter reaches the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans import facts, intermediate, mart, staging
from bazaar.session import configure
from bazaar.sources.raw import INGESTION_DATE, read_raw, read_seed


class Lake:
    def __init__(self, spark: SparkSession, source_dir: str,
                 ingested_before: str | None = None,
                 ingested_through: str | None = None,
                 seed_dir: str | None = None):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.seed_dir = seed_dir or source_dir
        self.ingested_before = ingested_before
        self.ingested_through = ingested_through

    def raw(self, table: str) -> DataFrame:
        """A raw table, cut to the landing dates of this lake."""
        df = read_raw(self.spark, self.source_dir, table)
        if self.ingested_before is not None:
            df = df.where(F.col(INGESTION_DATE) < F.lit(self.ingested_before))
        if self.ingested_through is not None:
            df = df.where(F.col(INGESTION_DATE) <= F.lit(self.ingested_through))
        return df

    @cached_property
    def seed(self) -> DataFrame:
        return read_seed(self.spark, self.seed_dir)

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("raw_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw("raw_order_items"))

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stage_order_payments(self.raw("raw_order_payments"))

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stage_order_reviews(self.raw("raw_order_reviews"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw("raw_customers"))

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw("raw_sellers"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw("raw_products"), self.seed)

    # intermediate
    @cached_property
    def int_order_items_agg(self) -> DataFrame:
        return intermediate.summarise_items(self.stg_order_items)

    @cached_property
    def int_order_payments_agg(self) -> DataFrame:
        return intermediate.summarise_payments(self.stg_order_payments)

    @cached_property
    def int_order_reviews_dedup(self) -> DataFrame:
        return intermediate.newest_reviews(self.stg_order_reviews)

    # marts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return facts.build_order_fact(self.stg_orders, self.int_order_items_agg,
                                      self.int_order_payments_agg,
                                      self.int_order_reviews_dedup, self.stg_customers)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return facts.build_item_fact(self.stg_order_items, self.stg_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return facts.build_dim_products(self.stg_products)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return facts.build_dim_sellers(self.stg_sellers)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return facts.build_dim_dates(self.stg_orders)

    @cached_property
    def order_measures(self) -> DataFrame:
        """The order fact's columns that need only orders and items.

        Same rows and values as those columns of ``fct_orders`` (every join
        of the fact is one-to-one), without the payment, review and customer
        joins, so reports on GMV, status and lateness shuffle less.
        """
        return facts.order_measures(self.stg_orders, self.int_order_items_agg)

    @cached_property
    def buyer_measures(self) -> DataFrame:
        """The order measures with the buyer's person and state, for reports on buyers."""
        return facts.buyer_measures(self.stg_orders, self.int_order_items_agg, self.stg_customers)

    @cached_property
    def mart_monthly_gmv(self) -> DataFrame:
        return mart.monthly_report(self.order_measures)

    def fct_orders_for(self, order_ids: DataFrame) -> DataFrame:
        """Order fact rows of the given orders only.

        Raw children are semi-joined to the order ids before staging; every
        staging key contains ``order_id`` (or, for customers, the orders'
        ``customer_id``), so this equals filtering the full fact while
        reading and shuffling only the rows of those orders.
        """
        ids = order_ids.select("order_id").distinct()
        orders = staging.stage_orders(self.raw("raw_orders").join(ids, "order_id", "left_semi"))
        items = staging.stage_order_items(self.raw("raw_order_items").join(ids, "order_id",
                                                                           "left_semi"))
        pays = staging.stage_order_payments(self.raw("raw_order_payments").join(
            ids, "order_id", "left_semi"))
        revs = staging.stage_order_reviews(self.raw("raw_order_reviews").join(
            ids, "order_id", "left_semi"))
        cust_ids = orders.select("customer_id").distinct()
        custs = staging.stage_customers(self.raw("raw_customers").join(
            cust_ids, "customer_id", "left_semi"))
        return facts.build_order_fact(orders, intermediate.summarise_items(items),
                                      intermediate.summarise_payments(pays),
                                      intermediate.newest_reviews(revs), custs)

    def fct_order_items_for(self, order_ids: DataFrame) -> DataFrame:
        """Item fact rows of the given orders only (children filtered before staging)."""
        ids = order_ids.select("order_id").distinct()
        orders = staging.stage_orders(self.raw("raw_orders").join(ids, "order_id", "left_semi"))
        items = staging.stage_order_items(self.raw("raw_order_items").join(ids, "order_id",
                                                                           "left_semi"))
        return facts.build_item_fact(items, orders)
