"""Tables stored as Parquet partitioned by the month of a timestamp.

A month folder per ``yyyy-MM`` (rows with a null timestamp go to Hive's
default partition folder) lets a reader bounded in time open only the months
that can hold matching rows.  Writes carry a ``rebalance`` hint on the month
column: rows of a month go to the same tasks, so each folder gets few files,
and adaptive execution splits a large month over several tasks and merges
small ones, from runtime sizes and without a sampling pass over the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_COL = "purchase_month"


def with_month(df: DataFrame, ts_col: str, month_col: str = MONTH_COL) -> DataFrame:
    return df.withColumn(month_col, F.date_format(F.col(ts_col), "yyyy-MM"))


def write_by_month(df: DataFrame, path: str, ts_col: str, keys: Sequence[str],
                   month_col: str = MONTH_COL, mode: str = "overwrite",
                   partitions: int | None = None) -> None:
    """Write ``df`` under one folder per month of ``ts_col``.

    With ``mode='overwrite'`` and dynamic partition overwrite, only the months
    present in ``df`` are replaced; the others keep their files.
    """
    data = balanced_by(with_month(df, ts_col, month_col), month_col, partitions)
    (data.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(month_col).parquet(path))


def balanced_by(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Group rows by ``column`` for a partitioned write, in right-sized tasks.

    The rebalance hint asks adaptive execution to split skewed partition
    values over several tasks and to coalesce small ones; an explicit
    ``partitions`` count fixes the number of tasks instead.
    """
    if partitions:
        return df.repartition(partitions, F.col(column))
    return df.hint("rebalance", column)


def month_schema(schema: T.StructType, month_col: str = MONTH_COL) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(month_col, T.StringType(), True)])


def read_by_month(spark: SparkSession, path: str, schema: T.StructType,
                  month_col: str = MONTH_COL) -> DataFrame:
    """Read a month-partitioned table back with its declared schema.

    The month column is declared a string, so ``2017-11`` is never inferred
    as anything else.
    """
    return spark.read.schema(month_schema(schema, month_col)).parquet(path)


def read_time_range(spark: SparkSession, path: str, schema: T.StructType, ts_col: str,
                    start: str, end: str, month_col: str = MONTH_COL) -> DataFrame:
    """Rows with ``start <= ts_col < end``, opening only the overlapping months.

    The bounds are turned into month bounds on the partition column, which
    Spark uses to prune folders before any file is opened; the exact time
    filter is then applied to the surviving rows (and pushed into the scan).
    """
    lo, hi = months_in_range(start, end)
    df = read_by_month(spark, path, schema, month_col)
    ts = F.col(ts_col)
    return (df.where((F.col(month_col) >= F.lit(lo)) & (F.col(month_col) <= F.lit(hi)))
            .where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))))


def months_in_range(start: str, end: str) -> tuple[str, str]:
    """First and last 'yyyy-MM' overlapping [start, end) for text timestamps."""
    s = dt.datetime.fromisoformat(start)
    e = dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)
    return s.strftime("%Y-%m"), e.strftime("%Y-%m")
