"""Shared pieces of the text and vector operators.

* reading a table of a source folder and storing an intermediate table in the
  session's shared folder;
* numpy views of Arrow string columns in bounded slices;
* word hashing without Python objects;
* connected components by alternating stars.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import checkpoint_root, configure, run_folder

BATCH_ROWS = 2_000         # rows that reach a Python worker at once
SLICE_BYTES = 1 << 20      # text handled at once inside a task
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text jobs: small Arrow batches, as one text may be megabytes long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return configure(spark)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table of a source folder, with the session settings the jobs rely on."""
    prepare(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: lineage ends, nothing is recomputed.

    Its shuffle files go as soon as it is written, so a job of many steps needs
    the disk of its largest step, not of all.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def likely_among(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``ids``; none that is in ``ids`` goes.

    Every id marks one bit, of 16 bits per id, and only these bits are
    broadcast.  An exact join by ``key`` then shuffles few texts in vain.
    """
    bits = 16 * ids.count() + 1
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    marks = (ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("__bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("__bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(slot) == F.col("__bucket")) & marked, "left_semi")


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# ---------------------------------------------------------------- numpy on Arrow strings

def string_slices(column: pa.Array, limit: int = SLICE_BYTES
                  ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices ``(first row, last row + 1, bytes, offsets)`` of a string column.

    Whole rows only: a slice exceeds ``limit`` bytes just when one row does.
    Nulls read as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + limit, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, last, raw[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads every input bit over the 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base (or of its inverse modulo 2**64), kept between slices."""
    if len(_powers[kind]) < n:
        base = np.uint64(_BASE if kind == "up" else pow(_BASE, -1, 1 << 64))
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def ascii_lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = ascii_lower_table()
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of each text, and each text's first word index.

    A word is a maximal run of bytes outside ``separators`` (a table over the
    256 byte values) and never crosses a text boundary.
    """
    inside = ~separators[raw]
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(raw) + 1, bool)
    after[:-1] = inside
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans from one prefix sum over the slice."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _power("up", len(raw)), out=total[1:])
    return mix64((total[ends] - total[starts]) * _power("down", len(raw) + 1)[starts])


# ---------------------------------------------------------------- connected components

def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of an undirected graph: ``node``, ``component`` (its smallest node).

    ``edges`` has two long columns ``a`` and ``b``; loops and repeats are
    allowed, and nodes without a link to another node are not returned.
    Alternating stars (large, then small) shrink every component to a star
    around its smallest node in logarithmically many rounds; each round keeps
    at most one row per link, ends in a reliable checkpoint, and reduces hot
    nodes map-side before its joins.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        links = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select("v").distinct().select("v", "v")
            return links.union(roots).toDF("node", "component")
        before = state
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
