"""Headered CSV exports read with every column a string.

Exports may quote fields holding commas, quotes (doubled inside quotes) or
line breaks.  Files with free text (reviews) are read in multi-line mode so
a quoted line break never splits a record; such files cannot be split across
tasks, so the option is per table and plain exports keep splittable reads.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.files import first_lines
from bazaar.sources.raw import string_schema

# Field values read as missing, besides the empty field: the usual spellings
# of "not available" in spreadsheet and dataframe exports.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A", "n/a", "-NaN",
               "-nan", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN", "#N/A N/A", "#NA",
               "-NA"]


def read_csv_export(spark: SparkSession, path: str | list[str], columns: Sequence[str],
                    multiline: bool = True,
                    null_tokens: Sequence[str] | None = NULL_TOKENS, enforce_names: bool = True) -> DataFrame:
    """Read a headered, comma-separated UTF-8 export; no type is inferred.

    A header with other names or another order than ``columns`` fails, unless
    ``enforce_names`` is false: then columns go by position.  Values are kept exactly (leading zeros, spaces, accents, emoji, CR LF);
    only the fields equal to one of ``null_tokens`` become null.
    """
    df = (spark.read.schema(string_schema(list(columns)))
          .option("header", True)
          .option("enforceSchema", not enforce_names)
          .option("multiLine", multiline)
          .option("quote", '"')
          .option("escape", '"')
          .option("encoding", "UTF-8")
          .option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    if not null_tokens:
        return df
    tokens = list(null_tokens)
    return df.select(*[F.when(F.col(c).isin(tokens), F.lit(None).cast("string"))
                       .otherwise(F.col(c)).alias(c) for c in columns])


def matched_csv_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """An export's declared ``columns``, each found by its name in the header of every file.

    Columns may stand in any order, which may differ between files, and others
    are ignored.  A file that lacks a declared column, or names one twice,
    raises ValueError before any row is read.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, line in first_lines(spark, path).items():
        header = tuple(next(csv.reader([line.removeprefix("\ufeff")]), []))
        wrong = [c for c in columns if header.count(c) != 1]
        if wrong:
            raise ValueError(f"{file} does not name each of these columns once: {', '.join(wrong)}")
        by_header.setdefault(header, []).append(file)
    if not by_header:
        raise ValueError(f"{path} holds no export")
    parts = []
    for header, found in by_header.items():
        places = [f"_{i}" if c not in columns else c for i, c in enumerate(header)]       # other names may repeat
        parts.append(read_csv_export(spark, found, places, enforce_names=False).select(*columns))
    return reduce(DataFrame.unionByName, parts)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV export: quotes doubled, nulls as empty fields."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"')
     .option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The category translation seed from its CSV file; empty fields become null."""
    return read_csv_export(spark, path, ["product_category_name",
                                         "product_category_name_english"],
                           multiline=False, null_tokens=[""])
