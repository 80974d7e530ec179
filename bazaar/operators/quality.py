"""Declarative data-quality checks.

Each check returns its violations as a DataFrame; no rows means it passes.
A suite counts all checks on the keys and single rows of one table in one
aggregate, so each table is read once, however many such checks it has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null ('' is not null)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring in two or more rows; nulls group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows with a non-null key that no parent row carries (exact match)."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-null values outside ``values`` with their row counts; nulls pass."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("row_count")))


def accepted_range(df: DataFrame, column: str, min_value) -> DataFrame:
    """Rows below the inclusive minimum; nulls and the minimum itself pass."""
    return df.where(F.col(column) < F.lit(min_value))


@dataclass(frozen=True)
class Check:
    """One named check on one table; ``violations`` builds its failing rows.

    A check that one aggregate over ``rows`` can count says how: ``failing``
    is true for a failing row, ``unique`` names columns whose values may not repeat.
    """
    table_name: str
    check_name: str
    violations: Callable[[], DataFrame]
    rows: DataFrame | None = None
    failing: Column | None = None
    unique: tuple[str, ...] = ()


def not_null_check(table: str, df: DataFrame, column: str) -> Check:
    return Check(table, f"not_null_{column}", lambda: not_null(df, column), df, failing=F.col(column).isNull())


def unique_check(table: str, df: DataFrame, column: str) -> Check:
    return Check(table, f"unique_{column}", lambda: unique(df, column), df, unique=(column,))


def unique_combination_check(table: str, df: DataFrame, columns: Sequence[str]) -> Check:
    return Check(table, "unique_combination_" + "_".join(columns), lambda: unique_combination(df, columns), df,
                 unique=tuple(columns))


def accepted_range_check(table: str, df: DataFrame, column: str, min_value) -> Check:
    return Check(table, f"accepted_range_{column}", lambda: accepted_range(df, column, min_value), df,
                 failing=F.col(column) < F.lit(min_value))


RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("failures", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
])


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def count_failures(check: Check) -> DataFrame:
    """One row: table, check, number of failing rows or values."""
    return check.violations().agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.table_name).alias("table_name"), F.lit(check.check_name).alias("check_name"), "failures")


def count_together(checks: Sequence[Check]) -> DataFrame:
    """Rows like :func:`count_failures` for checks on one table, at most one of them on unique values.

    Rows are counted per key first; a key that repeats then counts once, and
    failing rows add up.  A single null key never counts as repeated.
    """
    rows = checks[0].rows
    names = [f"__{i}" for i in range(len(checks))]
    counts = [F.count_if(F.lit(False) if c.failing is None else c.failing).alias(n) for c, n in zip(checks, names)]
    keys = next((c.unique for c in checks if c.unique), ())
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"), *counts)
    repeated = F.col("__rows") > 1
    if len(keys) == 1:
        repeated &= F.col(keys[0]).isNotNull()
    totals = per_key.agg(*[(F.count_if(repeated) if c.unique else F.coalesce(F.sum(n), F.lit(0))).alias(n)
                           for c, n in zip(checks, names)])
    lines = F.array(*[F.struct(F.lit(c.table_name).alias("table_name"), F.lit(c.check_name).alias("check_name"),
                               F.col(n).alias("failures")) for c, n in zip(checks, names)])
    return totals.select(F.inline(lines))


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """The counts of all checks as one DataFrame, in their order within a table."""
    together: dict[tuple, list[Check]] = {}
    parts = []
    for check in checks:
        if check.rows is None:
            parts.append(count_failures(check))
            continue
        group = together.setdefault((check.table_name, id(check.rows)), [])
        if check.unique and any(c.unique for c in group):
            parts.append(count_failures(check))
        else:
            group.append(check)
    parts += [count_together(group) for group in together.values()]
    found = reduce(DataFrame.unionByName, parts)
    return found.select("table_name", "check_name", "failures", _status(F.col("failures")).alias("status"))
