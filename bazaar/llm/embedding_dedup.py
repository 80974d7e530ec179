"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its ``PREFIX`` nearest pivots, reference vectors drawn
from the data.  Inverted lists, one per label and pivot, hold the vectors near
that pivot.  Vectors that share at least ``SHARED`` pivots are candidates; their
cosine is then computed exactly.  A pair is looked at once, in the list of the
smallest pivot it shares.

The number of pivots grows with the square root of the number of vectors, so
lists do too.  Pivots keep twice the link angle apart: a dense group of near
copies then has a pivot or two of its own, which all its members share, instead
of many about equally near ones of which each member names others.  Equal vectors are one class from the start, and lists longer
than ``LIST_ROWS`` are dealt to pairs of blocks.  Tasks return one row per
vector, its link count and one link that keeps the components whole, never the
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import common

PREFIX = 8                    # nearest pivots that describe a vector
SHARED = 2                    # pivots that candidates have in common
MAX_PIVOTS = 16_384           # bound on what every task receives
LIST_ROWS = 2_000


def is_finite_vector(column: str) -> Column:
    """Not null, not empty, and every component present and finite."""
    return F.expr(f"{column} is not null and size({column}) > 0 and "
                  f"forall({column}, x -> x is not null and abs(x) < double('infinity'))")


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths as doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)      # keeps tiny and huge vectors exact
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread(pivots: np.ndarray, similarity: float) -> np.ndarray:
    """The pivots that are more than twice the angle of ``similarity`` from every earlier one kept."""
    closest, free = max(2 * similarity ** 2 - 1, 0.5), np.ones(len(pivots), bool)
    for i in range(len(pivots)):
        if free[i]:
            free[i + 1:] &= pivots[i + 1:] @ pivots[i] < closest
    return pivots[free]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    k = min(PREFIX, len(pivots))
    closeness = vectors @ pivots.T
    near = np.argpartition(-closeness, k - 1, axis=1)[:, :k]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(closeness, near, 1), axis=1, kind="stable"), 1)


def _links(similarity: float, needed: int):
    """Per list (or pair of its blocks): how many rows each vector links with, and one link for the components."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        pivot, i, j = (key[n].as_py() for n in (2, 3, 4))
        rows = rows.combine_chunks()
        ids, weight, own = (rows.column(c).to_numpy() for c in ("id", "n", "own"))
        vectors = _unit(matrix(rows.column("v").combine_chunks()))
        near = matrix(rows.column("near").combine_chunks()).astype(np.int64)
        used, place = np.unique(near, return_inverse=True)
        has = np.zeros((len(ids), len(used)), np.float32)
        has[np.arange(len(ids))[:, None], place.reshape(near.shape)] = 1
        earlier = has[:, used < pivot]
        count, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a in range(0, len(ids), 512):                      # bounded working memory
            part = slice(a, a + 512)
            linked = (has[part] @ has.T >= needed) & (earlier[part] @ earlier.T == 0)
            linked[np.arange(linked.shape[0]), np.arange(a, a + linked.shape[0])] = False
            if i != j:
                linked &= own[part, None] != own[None, :]
            some = np.flatnonzero(linked.any(axis=1))
            linked[some] &= vectors[part][some] @ vectors.T >= similarity
            count[part] = linked @ weight
            for r in some:
                joined = np.unique(np.append(label[linked[r]], label[a + r]))
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
        kept = count > 0
        return pa.table({"a": ids[kept], "b": ids[label[kept]], "links": count[kept]})
    return run


def link_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (vec_id, label, embedding).

    Vectors link when their labels and lengths are equal and their cosine is
    at least ``similarity``.  Null labels and ids, and vectors that are null,
    empty, zero or not finite link with nothing.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = (is_finite_vector("v") & F.expr("exists(v, x -> x <> 0)")
              & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    hashed = (F.xxhash64("label", "v"), F.hash("v", "label"))
    classes = common.stored(rows.where(usable).groupBy("label", "v")
                            .agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vector_classes")
    total = classes.count()
    wanted = min(MAX_PIVOTS, max(PREFIX * 4, int(2 * total ** 0.5)))
    drawn = [r.v for r in classes.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(wanted).select("v").collect()]
    width = max(map(len, drawn), default=1)
    chosen = spread(_unit(np.array([p + [0.0] * (width - len(p)) for p in drawn])), similarity) if drawn else np.zeros((1, 1))
    pivots = spark.sparkContext.broadcast(chosen)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([len(v) for v in batch.column(1)])
            for length in np.unique(size):
                part = batch.filter(pa.array(size == length))
                unit = _unit(matrix(part.column(1)))
                near = np.zeros((len(unit), min(PREFIX, len(pivots.value))), np.int64)
                for a in range(0, len(unit), 1024):
                    reference = np.zeros((len(pivots.value), length))
                    shared = min(length, pivots.value.shape[1])
                    reference[:, :shared] = pivots.value[:, :shared]
                    near[a:a + 1024] = nearest_pivots(unit[a:a + 1024], reference)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(near.tolist(), pa.list_(pa.int64()))],
                                                 names=["id", "v", "n", "label", "near"])

    label_type = classes.schema["label"].dataType.simpleString()
    described = common.stored(classes.select("id", "v", "n", "label").mapInArrow(
        describe, f"id long, v array<double>, n long, label {label_type}, near array<long>"), "pivot_prefixes")
    lists = described.select("id", "label", F.size("v").alias("length"), F.explode("near").alias("pivot"))
    sizes = lists.groupBy("label", "length", "pivot").agg(F.count("*").alias("m")).where("m > 1") \
        .withColumn("blocks", F.ceil(F.col("m") / LIST_ROWS).cast("int"))
    dealt = (described.withColumn("length", F.size("v")).withColumn("pivot", F.explode("near"))
             .join(sizes, ["label", "length", "pivot"])
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("label", "length", "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "id", "n", "own", "v", "near"))
    found = common.stored(dealt.groupBy("label", "length", "pivot", "i", "j").applyInArrow(
        _links(similarity, min(SHARED, len(chosen))), "a long, b long, links long"), "vector_links")
    joined = common.components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = (classes.join(counts, F.col("id") == F.col("a"), "left").join(joined, F.col("id") == F.col("node"), "left")
             .select(hashed[0].alias("h1"), hashed[1].alias("h2"), "n", F.coalesce("links", F.lit(0)).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    keyed = rows.select("vec_id", F.when(usable, hashed[0]).alias("h1"), F.when(usable, hashed[1]).alias("h2"))
    return (keyed.join(named, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("n") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label at a cosine of 0.93: one row per vector."""
    return link_vectors(common.read_table(spark, source_dir, "embeddings"))
