"""The raw zone: declared all-string schemas and readers.

Every raw column is a nullable string exactly as exported; typing happens in
staging.  Each table ends with the string partition column ``ingestion_date``
(the day a row was landed; ``1900-01-01`` marks catalogue tables landed once).

Two physical layouts are read the same way:

* a source folder holding one Parquet file (or folder) per table,
  ``<dir>/<table>.parquet``;
* a landed raw zone, ``<dir>/<table>/ingestion_date=<d>/part-*.parquet``,
  as written by :mod:`bazaar.sources.landing`.

The schema is always declared, so ``ingestion_date`` stays a string and is
never inferred as a date, and column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources.files import exists

INGESTION_DATE = "ingestion_date"
CATALOGUE_DATE = "1900-01-01"

# Column lists of the raw exports, in file order (without ingestion_date).
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "raw_order_items": [
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ],
    "raw_order_payments": [
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
    ],
    "raw_order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ],
    "raw_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ],
    # "lenght" is the export's own spelling.
    "raw_products": [
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "raw_sellers": [
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
    ],
    "raw_geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ],
}

SEED_TABLE = "category_translation"
SEED_COLUMNS = ["product_category_name", "product_category_name_english"]

# Tables landed every day with their orders, and the catalogue landed once.
DAILY_TABLES = ["raw_orders", "raw_order_items", "raw_order_payments",
                "raw_order_reviews", "raw_customers"]
CATALOGUE_TABLES = ["raw_products", "raw_sellers", "raw_geolocation"]
RAW_TABLES = list(RAW_COLUMNS)


def string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def raw_schema(table: str, with_ingestion_date: bool = True) -> T.StructType:
    """Declared schema of a raw table: all strings, ``ingestion_date`` last."""
    cols = list(RAW_COLUMNS[table])
    if with_ingestion_date:
        cols.append(INGESTION_DATE)
    return string_schema(cols)


def seed_schema() -> T.StructType:
    return string_schema(SEED_COLUMNS)


def table_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Location of a table in a source folder: ``<table>.parquet`` if present, else ``<table>``.

    Checked through the session's Hadoop file system, so any URI scheme works.
    """
    flat = os.path.join(source_dir, f"{table}.parquet")
    return flat if exists(spark, flat) else os.path.join(source_dir, table)


def read_raw(spark: SparkSession, source_dir: str, table: str,
             missing_ok: bool = False) -> DataFrame:
    """Read one raw table with its declared all-string schema.

    Works for a flat ``<table>.parquet`` and for a Hive-style folder
    partitioned by ``ingestion_date``; in the second case the partition
    column is read as a string, never as a date.  With ``missing_ok``, a
    table nothing was landed for yet reads as empty.
    """
    path = table_path(spark, source_dir, table)
    if missing_ok:
        if not exists(spark, path):
            return spark.createDataFrame([], raw_schema(table))
    reader = spark.read.schema(raw_schema(table))
    if not path.endswith(".parquet"):
        reader = reader.option("basePath", path)
    return reader.parquet(path)


def read_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the category translation seed (product_category_name -> English)."""
    return spark.read.schema(seed_schema()).parquet(table_path(spark, source_dir, SEED_TABLE))


def scan_partition(df: DataFrame, ingestion_date: str | None) -> DataFrame:
    """Keep one ingestion date, or everything when ``ingestion_date`` is None.

    The equality reaches the Parquet scan as a pushed filter (and prunes
    partitions in a landed layout); an absent date yields no rows.
    """
    if ingestion_date is None:
        return df
    return df.where(F.col(INGESTION_DATE) == F.lit(ingestion_date))
