"""The declared data tests of the marketplace tables, and the gate that runs them.

37 checks cover keys, foreign keys, accepted values and ranges of the staged
and curated tables.  :func:`gated_build` writes tables in dependency order
and leaves every table downstream of a failing check unwritten, so a bad
load never reaches the report.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import ORDER_STATUSES, PAYMENT_TYPES
from bazaar.operators import quality as q
from bazaar.operators.quality import RESULT_SCHEMA, Check, run_checks
from bazaar.operators.partitioned import MONTH_COL, read_by_month, write_by_month
from bazaar.operators.scd2 import current_versions, snapshot_run
from bazaar.plans import facts, intermediate, mart
from bazaar.plans.customers import representatives
from bazaar.plans.lake import Lake
from bazaar.session import run_folder
from bazaar.sources import files

REVIEW_SCORES = [1, 2, 3, 4, 5]


def key_checks(table: str, df: DataFrame, column: str) -> list[Check]:
    return [q.unique_check(table, df, column), q.not_null_check(table, df, column)]


def stg_orders_checks(orders: DataFrame, customers: DataFrame) -> list[Check]:
    t = "stg_orders"
    return key_checks(t, orders, "order_id") + [
        q.not_null_check(t, orders, "customer_id"),
        Check(t, "relationships_customer_id",
              lambda: q.relationships(orders, "customer_id", customers, "customer_id")),
        Check(t, "accepted_values_order_status",
              lambda: q.accepted_values(orders, "order_status", ORDER_STATUSES)),
    ]


def stg_items_checks(items: DataFrame, orders: DataFrame) -> list[Check]:
    t = "stg_order_items"
    return [
        q.unique_combination_check(t, items, ["order_id", "order_item_id"]),
        q.not_null_check(t, items, "order_id"),
        Check(t, "relationships_order_id",
              lambda: q.relationships(items, "order_id", orders, "order_id")),
        q.accepted_range_check(t, items, "price", 0),
    ]


def stg_payments_checks(payments: DataFrame) -> list[Check]:
    t = "stg_order_payments"
    return [
        q.not_null_check(t, payments, "order_id"),
        Check(t, "accepted_values_payment_type",
              lambda: q.accepted_values(payments, "payment_type", PAYMENT_TYPES)),
    ]


def stg_reviews_checks(reviews: DataFrame) -> list[Check]:
    return [Check("stg_order_reviews", "accepted_values_review_score",
                  lambda: q.accepted_values(reviews, "review_score", REVIEW_SCORES))]


def stg_customers_checks(customers: DataFrame) -> list[Check]:
    t = "stg_customers"
    return key_checks(t, customers, "customer_id") + [
        q.not_null_check(t, customers, "customer_unique_id")]


def fact_checks(fct: DataFrame) -> list[Check]:
    t = "fct_orders"
    return key_checks(t, fct, "order_id") + [
        q.not_null_check(t, fct, "customer_unique_id"),
        q.accepted_range_check(t, fct, "gmv", 0),
        q.not_null_check(t, fct, "order_status"),
    ]


def item_fact_checks(fct: DataFrame, products: DataFrame, sellers: DataFrame) -> list[Check]:
    t = "fct_order_items"
    return [
        q.unique_combination_check(t, fct, ["order_id", "order_item_id"]),
        Check(t, "relationships_product_id",
              lambda: q.relationships(fct, "product_id", products, "product_id")),
        Check(t, "relationships_seller_id",
              lambda: q.relationships(fct, "seller_id", sellers, "seller_id")),
    ]


def mart_checks(report: DataFrame) -> list[Check]:
    return key_checks("mart_monthly_gmv", report, "year_month")


def suite(get) -> dict:
    """The 37 checks by guarded table: ``name -> () -> [Check]``.

    ``get(name)`` supplies a table; it is only called when a table's checks
    are built, so checks of one layer never force later layers to be built.
    """
    return {
        "stg_orders": lambda: stg_orders_checks(get("stg_orders"), get("stg_customers")),
        "stg_order_items": lambda: stg_items_checks(get("stg_order_items"), get("stg_orders")),
        "stg_order_payments": lambda: stg_payments_checks(get("stg_order_payments")),
        "stg_order_reviews": lambda: stg_reviews_checks(get("stg_order_reviews")),
        "stg_customers": lambda: stg_customers_checks(get("stg_customers")),
        "stg_products": lambda: key_checks("stg_products", get("stg_products"), "product_id"),
        "stg_sellers": lambda: key_checks("stg_sellers", get("stg_sellers"), "seller_id"),
        "fct_orders": lambda: fact_checks(get("fct_orders")),
        "fct_order_items": lambda: item_fact_checks(get("fct_order_items"), get("dim_products"),
                                                    get("dim_sellers")),
        "dim_customers": lambda: key_checks("dim_customers", get("dim_customers"),
                                             "customer_unique_id"),
        "dim_products": lambda: key_checks("dim_products", get("dim_products"), "product_id"),
        "dim_sellers": lambda: key_checks("dim_sellers", get("dim_sellers"), "seller_id"),
        "dim_dates": lambda: key_checks("dim_dates", get("dim_dates"), "date_day"),
        "mart_monthly_gmv": lambda: mart_checks(get("mart_monthly_gmv")),
    }


# Which tables each table is built from (only the guarded ones matter).
UPSTREAM: dict[str, list[str]] = {
    "stg_orders": [], "stg_order_items": [], "stg_order_payments": [],
    "stg_order_reviews": [], "stg_customers": [], "stg_products": [], "stg_sellers": [],
    "dim_customers": ["stg_customers"],
    "dim_products": ["stg_products"],
    "dim_sellers": ["stg_sellers"],
    "dim_dates": ["stg_orders"],
    "fct_orders": ["stg_orders", "stg_order_items", "stg_order_payments",
                   "stg_order_reviews", "stg_customers"],
    "fct_order_items": ["stg_order_items", "stg_orders", "dim_products", "dim_sellers"],
    "mart_monthly_gmv": ["fct_orders"],
}


def blocked_tables(failed: set[str]) -> set[str]:
    """Tables that must not be written: the failing ones and everything downstream."""
    blocked = set(failed)
    changed = True
    while changed:
        changed = False
        for table, ups in UPSTREAM.items():
            if table not in blocked and any(u in blocked for u in ups):
                blocked.add(table)
                changed = True
    return blocked


# Build order: a layer is built from the stored tables of the layers before it.
LAYERS = [
    ["stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews",
     "stg_customers", "stg_products", "stg_sellers"],
    ["dim_customers", "dim_products", "dim_sellers", "dim_dates", "fct_orders",
     "fct_order_items"],
    ["mart_monthly_gmv"],
]
# Tables stored by purchase month, with their keys.
BY_MONTH = {"fct_orders": ["order_id"], "fct_order_items": ["order_id", "order_item_id"]}


def model_builders(lake, as_of) -> dict:
    """How each guarded table is built from ``get(name)`` of its inputs."""
    return {
        **{n: (lambda get, n=n: getattr(lake, n)) for n in LAYERS[0]},
        "dim_customers": lambda get: current_versions(
            snapshot_run(None, representatives(get("stg_customers")), as_of)),
        "dim_products": lambda get: facts.build_dim_products(get("stg_products")),
        "dim_sellers": lambda get: facts.build_dim_sellers(get("stg_sellers")),
        "dim_dates": lambda get: facts.build_dim_dates(get("stg_orders")),
        "fct_orders": lambda get: facts.build_order_fact(
            get("stg_orders"), intermediate.summarise_items(get("stg_order_items")),
            intermediate.summarise_payments(get("stg_order_payments")),
            intermediate.newest_reviews(get("stg_order_reviews")), get("stg_customers")),
        "fct_order_items": lambda get: facts.build_item_fact(get("stg_order_items"),
                                                             get("stg_orders")),
        "mart_monthly_gmv": lambda get: mart.monthly_report(get("fct_orders")),
    }


def gated_build(spark: SparkSession, lake, out_dir: str, as_of,
                block_on_failure: bool = True) -> tuple[list, dict[str, str]]:
    """Build, test and publish the guarded tables layer by layer.

    Each table whose inputs all passed is computed once, written under
    ``<out_dir>/_staged`` and tested on the stored rows; the next layer is
    built from those stored tables.  A table is published to
    ``<out_dir>/<name>`` only when it and everything upstream passed.  A
    table downstream of a failure is never written, but its checks are still
    counted over its lazily computed rows, so every check reports.
    The tables of a layer are independent, so their writes run as
    concurrent Spark jobs.  With ``block_on_failure=False`` failing checks
    are reported but block nothing.  Returns the check result rows (one
    small row per check) and the published paths.
    """
    builders = model_builders(lake, as_of)
    tables: dict[str, DataFrame] = {}

    def get(name: str) -> DataFrame:
        if name not in tables:
            tables[name] = builders[name](get)
        return tables[name]

    checks = suite(get)
    results, failed, published = [], set(), {}
    staged_dir = os.path.join(out_dir, "_staged")
    for layer in LAYERS:
        blocked = blocked_tables(failed) if block_on_failure else set()
        todo = [(n, get(n)) for n in layer if n not in blocked]

        def store(item):
            name, df = item
            path = os.path.join(staged_dir, name)
            if name in BY_MONTH:
                write_by_month(df, path, "order_purchase_timestamp", BY_MONTH[name])
            else:
                df.write.mode("overwrite").parquet(path)
            return name, _stored(spark, name, path, df.schema)

        with ThreadPoolExecutor(max_workers=min(4, max(1, len(todo)))) as pool:
            for name, stored in pool.map(store, todo):
                tables[name] = stored
        written = [n for n, _ in todo]
        layer_rows = run_checks([c for n in layer for c in checks[n]()]).collect()
        results.extend(layer_rows)
        failed |= {r["table_name"] for r in layer_rows if r["status"] == "fail"}
        for name in written:
            if not block_on_failure or name not in blocked_tables(failed):
                final = os.path.join(out_dir, name)
                files.rename(spark, os.path.join(staged_dir, name), final)
                tables[name] = _stored(spark, name, final, tables[name].schema)
                published[name] = final
    return results, published


def _stored(spark: SparkSession, name: str, path: str, schema) -> DataFrame:
    if name in BY_MONTH:
        return read_by_month(spark, path, schema).drop(MONTH_COL)
    return spark.read.schema(schema).parquet(path)


# jobs --------------------------------------------------------------------------

def dq_suite_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all 37 data tests and write only the tables they let through."""
    lake = Lake(spark, source_dir)
    as_of = lake.stg_orders.agg(F.max("order_purchase_timestamp")).first()[0]
    rows, _ = gated_build(spark, lake, os.path.join(run_folder(spark, "dq_suite_gate"), "curated"),
                          as_of)
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def table_of(lake: Lake, name: str) -> DataFrame:
    """A raw table (``raw_*``) or a model of the lake, by name."""
    return lake.raw(name) if name.startswith("raw_") else getattr(lake, name)


def dq_not_null(spark: SparkSession, source_dir: str, table: str = "fct_orders",
                column: str = "customer_unique_id") -> DataFrame:
    """Rows whose required column is null; by default orders without a person.

    For the default check the order's buyer id from the staged orders is
    attached; for another table the failing rows are returned whole.
    """
    lake = Lake(spark, source_dir)
    bad = q.not_null(table_of(lake, table), column)
    if (table, column) != ("fct_orders", "customer_unique_id"):
        return bad
    return bad.select("order_id").join(lake.stg_orders.select("order_id", "customer_id"),
                                       "order_id", "left")


def dq_unique(spark: SparkSession, source_dir: str, table: str = "raw_customers",
              column: str = "customer_id") -> DataFrame:
    """Non-null values occurring more than once; by default buyer ids in the raw customers."""
    return q.unique(table_of(Lake(spark, source_dir), table), column)


def dq_relationships(spark: SparkSession, source_dir: str, child: str = "stg_order_items",
                     column: str = "order_id", parent: str = "stg_orders",
                     parent_column: str = "order_id",
                     show: tuple[str, ...] = ("order_id", "order_item_id")) -> DataFrame:
    """Child rows whose key has no parent; by default staged items without an order."""
    lake = Lake(spark, source_dir)
    bad = q.relationships(table_of(lake, child), column, table_of(lake, parent), parent_column)
    return bad.select(*show)


def dq_accepted_values(spark: SparkSession, source_dir: str, table: str = "stg_orders",
                       column: str = "order_status",
                       values: tuple = tuple(ORDER_STATUSES)) -> DataFrame:
    """Values outside an accepted list with their row counts; by default order statuses."""
    return q.accepted_values(table_of(Lake(spark, source_dir), table), column, list(values))


def dq_accepted_range(spark: SparkSession, source_dir: str, table: str = "stg_order_items",
                      column: str = "price", minimum=0,
                      show: tuple[str, ...] = ("order_id", "order_item_id", "price")) -> DataFrame:
    """Rows below an inclusive minimum; by default staged items priced below zero."""
    bad = q.accepted_range(table_of(Lake(spark, source_dir), table), column, minimum)
    return bad.select(*show)


def dq_unique_combination(spark: SparkSession, source_dir: str, table: str = "raw_order_items",
                          columns: tuple[str, ...] = ("order_id", "order_item_id")) -> DataFrame:
    """Repeated key combinations with their row counts; by default raw item keys."""
    return q.unique_combination(table_of(Lake(spark, source_dir), table), list(columns))
