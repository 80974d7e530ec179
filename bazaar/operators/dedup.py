"""Keeping one row per key.

Both operators are ``row_number() = 1`` over a window, which Spark plans as a
``WindowGroupLimit``: a partial top-1 runs inside each map task before the
shuffle, so a key holding a large share of the rows (or many exact repeats)
sends one row per map task across the network, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_number"


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (nulls in keys group together)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def current_rows(df: DataFrame, keys: Sequence[str], version_col: str = "ingestion_date",
                 drop_version: bool = True) -> DataFrame:
    """One current row per key: the greatest ``version_col`` wins.

    Remaining ties go to the row whose other columns, compared as raw text in
    column order with nulls last, are smallest, so exact repeats count once
    and the choice never depends on file order.
    """
    others = [c for c in df.columns if c not in keys and c != version_col]
    order = [F.col(version_col).desc()] + [F.col(c).asc_nulls_last() for c in others]
    out = first_per_group(df, keys, order)
    return out.drop(version_col) if drop_version else out
