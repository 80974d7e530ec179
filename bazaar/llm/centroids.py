"""Clustering of vectors around centroids, exactly, in integers.

Vectors and centroids pass through a Walsh-Hadamard transform with integer
coefficients, ordered from coarse to fine.  It keeps squared distances but for
a known factor, so a sum over the first coefficients is a lower bound.  Each
assignment sums coefficient differences level by level and drops a centroid as
soon as it is strictly worse than the full distance of the leading one; those
that remain are summed to the end, and ties go to the smaller number.

Only sums per centroid and the centroids themselves reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import common

LARGEST = 1 << 24          # integer components beyond this could overflow a squared distance
ROWS = 2_048               # vectors assigned at once inside a task


def walsh(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix of a power-of-two size, columns by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((np.diff(matrix, axis=0) != 0).sum(axis=0))]


def integer_rows(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column with ``size`` finite components, and floor(scale * component) of each."""
    lengths = np.diff(np.asarray(column.offsets))
    rows = np.flatnonzero((lengths == size) & np.asarray(column.is_valid()))
    flat = column.values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    values = flat[np.asarray(column.offsets)[rows][:, None] + np.arange(size)]
    finite = np.isfinite(values).all(axis=1)
    rows, whole = rows[finite], np.floor(scale * values[finite])
    if np.abs(whole).max(initial=0) > LARGEST:
        raise ValueError(f"a vector component exceeds {LARGEST / scale}, the largest that is clustered exactly")
    return rows, whole.astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared coefficient distance to, the nearest centroid of each vector (coefficients, int64)."""
    size = vectors.shape[1]
    level = max(1, size // 8)
    sums = np.zeros((len(vectors), len(centroids)), np.int64)
    for i in range(level):
        sums += np.square(vectors[:, i, None] - centroids[:, i])
    leader = centroids[sums.argmin(axis=1)]
    bound = np.square(vectors - leader).sum(axis=1)
    row, number = np.nonzero(sums <= bound[:, None])
    sums = sums[row, number]
    while level < size:
        finer = slice(level, 2 * level)
        sums += np.square(vectors[row, finer] - centroids[number, finer]).sum(axis=1)
        left = sums <= bound[row]
        row, number, sums = row[left], number[left], sums[left]
        level *= 2
    best = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(vectors)))) if len(row) else sums
    hit = np.flatnonzero(sums == best[row])
    first = hit[np.searchsorted(row[hit], np.arange(len(vectors)))]
    return number[first], best


def coefficients(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and transformed integer components of the vectors that take part."""
    matrix = walsh(size).astype(np.float64)          # products stay below 2**53, so they are exact

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = integer_rows(batch.column(1), size, scale)
            flat = pa.array((whole @ matrix).astype(np.int32).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists], names=["vec_id", "c"])

    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(run, "vec_id long, c array<int>"))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            part = batch.slice(first, ROWS)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, size).astype(np.int64)


def moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: centroids (integer components) replaced by the floored means of their vectors."""
    size = centroids.shape[1]
    matrix = walsh(size)
    near = centroids @ matrix
    names = [f"s{i}" for i in range(size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(near), size), np.int64), np.zeros(len(near), np.int64)
        for _, block in _blocks(batches, size):
            numbers, _ = nearest(block, near)
            np.add.at(sums, numbers, block)
            counts += np.bincount(numbers, minlength=len(near))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *map(pa.array, sums[used].T)],
                                         names=["cluster", "n", *names])

    partial = kept.mapInArrow(run, ", ".join(f"{c} long" for c in ["cluster", "n", *names]))
    totals = partial.groupBy("cluster").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ["n", *names]])
    result = centroids.copy()
    for row in totals.collect():                     # one row per centroid
        back = np.array([int(row[c]) for c in names], object) @ matrix.T.astype(object) // size
        result[row.cluster] = [int(x) // int(row.n) for x in back]
    return result


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
            seed: str = "2") -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding, ...) after ``rounds`` rounds from pseudo-random first centroids.

    Components x become floor(``scale`` * x).  Vectors that are null, have not
    exactly ``size`` components (a power of two), or hold a null or non-finite one are left
    out; repeated rows each count.  The first centroids are the vectors with the smallest
    sha256 of ``seed:vec_id`` (without an id last), fewer if there are fewer vectors.

    Returns per vector: vec_id, cluster, distance (squared), cluster_inertia,
    inertia, centroid_sha256 (of the centroid's components joined by commas).
    """
    spark = vectors.sparkSession
    kept = common.stored(coefficients(vectors, size, scale), "coefficients")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "c").limit(clusters).collect()
    centroids = np.array([r.c for r in first], np.int64).reshape(-1, size) @ walsh(size).T // size
    for _ in range(rounds if first else 0):
        centroids = moved(kept, centroids)
    near = centroids @ walsh(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, size):
            numbers, distances = nearest(block, near)
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers.astype(np.int32)), pa.array(distances // size)],
                                             names=["vec_id", "cluster", "distance"])

    found = common.stored(kept.mapInArrow(run, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.d for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    facts = [(i, d, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
             for i, d in inertia.items()]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(table), "cluster")          # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster, distance and centroid of every usable vector, after five rounds with 40 centroids."""
    return cluster(common.read_table(spark, source_dir, "embeddings"))
