"""Jobs that land source exports into a raw zone under the shared folder.

The source is each table of ``source_dir`` without its ``ingestion_date``;
the raw zone is a new folder of the run, laid out by ``ingestion_date``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import configure, run_folder
from bazaar.sources.landing import backfill_range, bootstrap, land_day
from bazaar.sources.raw import (CATALOGUE_TABLES, DAILY_TABLES, INGESTION_DATE, read_raw)


def source_tables(spark: SparkSession, source_dir: str, tables) -> dict[str, DataFrame]:
    """The given tables of ``source_dir`` as exported, without ``ingestion_date``."""
    return {t: read_raw(spark, source_dir, t).drop(INGESTION_DATE) for t in tables}


def replay_day_landing(spark: SparkSession, source_dir: str,
                       run_date: str = "2017-11-24") -> DataFrame:
    """Land one day's orders and their children under ``ingestion_date=run_date``."""
    configure(spark)
    raw_root = os.path.join(run_folder(spark, "replay_day_landing"), "raw")
    return land_day(spark, source_tables(spark, source_dir, DAILY_TABLES), run_date, raw_root)


def bootstrap_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the catalogue tables whole under the sentinel day 1900-01-01."""
    configure(spark)
    raw_root = os.path.join(run_folder(spark, "bootstrap_landing"), "raw")
    return bootstrap(spark, source_tables(spark, source_dir, CATALOGUE_TABLES), raw_root)


def date_range_backfill(spark: SparkSession, source_dir: str, start_date: str = "2017-11-01",
                        end_date: str = "2017-11-30") -> DataFrame:
    """Land every day of an inclusive range with its children, reading the source once."""
    configure(spark)
    raw_root = os.path.join(run_folder(spark, "date_range_backfill"), "raw")
    return backfill_range(spark, source_tables(spark, source_dir, DAILY_TABLES),
                          start_date, end_date, raw_root)
