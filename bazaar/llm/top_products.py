"""Exact top-k search by inner product with best-first M-trees.

Candidates are dealt to blocks of bounded size; each block's vectors form an
M-tree: pages of entries around routing vectors, with covering radii and the
distance of every entry to its page's routing vector.  As

    2 q.x = |q|^2 + |x|^2 - d(q, x)^2,

a lower bound on a distance is an upper bound on an inner product.  The search
opens the page with the best bound first and uses the stored distances and the
triangle inequality to pass over pages and vectors without computing theirs.
The best of all blocks then meet in one ranking.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm import common
from bazaar.llm.embedding_dedup import is_finite_vector, matrix

BLOCK_ROWS = 16_384           # vectors of one tree
QUERY_ROWS = 2_048            # queries that visit a tree together
PAGE = 128
SCALE = 1024


class Page:
    """Entries around one routing vector: vectors of a leaf, or child pages."""

    def __init__(self, rows: np.ndarray, members: np.ndarray, centre: np.ndarray):
        own = rows[members]
        self.centre = centre
        self.members = members
        self.away = np.linalg.norm(own - centre, axis=1)          # each vector's distance to the routing vector
        self.radius = float(self.away.max())
        self.norm2 = np.einsum("ij,ij->i", own, own)
        self.largest = float(self.norm2.max())
        self.pages: list[Page] = []
        if len(members) <= PAGE:
            return
        routes = own[np.linspace(0, len(members) - 1, min(32, len(members) // PAGE + 1)).astype(int)]
        far = (routes ** 2).sum(axis=1) - 2 * own @ routes.T
        side = far.argmin(axis=1)
        if len(np.unique(side)) == 1:                             # equal vectors: any split will do
            side = np.arange(len(members)) * len(routes) // len(members)
        self.pages = [Page(rows, members[side == s], routes[s]) for s in np.unique(side)]
        self.child_away = np.array([np.linalg.norm(p.centre - centre) for p in self.pages])
        self.child_radius = np.array([p.radius for p in self.pages])
        self.child_largest = np.array([p.largest for p in self.pages])
        self.child_centres = np.stack([p.centre for p in self.pages])


def search(root: Page, rows: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int
           ) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, id)`` by inner product, smaller ids first among equals, without id ``own``."""
    q2 = float(query @ query)
    best: list[tuple[float, int]] = []                            # min-heap of (score, -id)
    slack = 0.5 + 1e-9 * (q2 + root.largest)                      # scores are whole numbers
    limit = lambda: best[0][0] - slack if len(best) == k else -np.inf
    bound = lambda norm2, distance: (q2 + norm2 - np.maximum(distance, 0) ** 2) / 2
    start = float(np.linalg.norm(query - root.centre))
    waiting = [(-np.inf, 0, start, root)]
    serial = 0
    while waiting:
        minus, _, distance, page = heapq.heappop(waiting)
        if -minus < limit():
            break
        if page.pages:
            near = np.flatnonzero(bound(page.child_largest, abs(distance - page.child_away) - page.child_radius) >= limit())
            exact = np.linalg.norm(page.child_centres[near] - query, axis=1)
            reach = bound(page.child_largest[near], exact - page.child_radius[near])
            for c, d, b in zip(near.tolist(), exact.tolist(), reach.tolist()):
                if b >= limit():
                    serial += 1
                    heapq.heappush(waiting, (-b, serial, d, page.pages[c]))
            continue
        open_ = page.members[bound(page.norm2, abs(distance - page.away)) >= limit()]
        scores = rows[open_] @ query
        if len(best) == k:
            good = scores >= best[0][0]
            open_, scores = open_[good], scores[good]
        for score, vec in zip(scores.tolist(), ids[open_].tolist()):
            if vec != own:
                if len(best) < k:
                    heapq.heappush(best, (score, -vec))
                elif (score, -vec) > best[0]:
                    heapq.heapreplace(best, (score, -vec))
    return [(int(s), -v) for s, v in best]


def _search_block(k: int):
    def run(data: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if data.num_rows and queries.num_rows:
            rows = matrix(data.column("v").combine_chunks())
            ids = data.column("vec_id").to_numpy()
            root = Page(rows, np.arange(len(rows)), rows.mean(axis=0))
            asked = matrix(queries.column("v").combine_chunks())
            for own, query in zip(queries.column("vec_id").to_pylist(), asked):
                out += [(own, vec, score) for score, vec in search(root, rows, ids, query, own, k)]
        table = np.array(out, np.int64).reshape(-1, 3)
        return pa.table({"query_id": table[:, 0], "vec_id": table[:, 1], "score": table[:, 2]})
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``k`` best rows of ``vectors`` for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; components become
    ``floor(1024 * x)`` and scores are exact up to 2**53.  Vectors that are
    null, empty or not finite, or have no id, take no part; only vectors of one
    length are compared.  Rows that repeat an id count once, with the smallest
    vector, and a query never finds its own id.
    """
    def ready(df: DataFrame, block_rows: int, name: str) -> tuple[DataFrame, int]:
        whole = F.expr(f"transform(v, x -> cast(floor({SCALE} * x) as double))")
        rows = (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
                .where(is_finite_vector("v") & F.col("vec_id").isNotNull())
                .groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("v", whole))
        rows = common.stored(rows, name)
        blocks = max(1, -(-rows.count() // block_rows))
        return rows.withColumn("length", F.size("v")), blocks

    data, n_data = ready(vectors, BLOCK_ROWS, "search_vectors")
    asked, n_asked = ready(queries, QUERY_ROWS, "search_queries")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = data.withColumn("i", F.pmod(F.xxhash64("vec_id"), F.lit(n_data)).cast("int")).withColumn("j", everywhere(n_asked))
    asked = asked.withColumn("j", F.pmod(F.xxhash64("vec_id"), F.lit(n_asked)).cast("int")).withColumn("i", everywhere(n_data))
    found = data.groupBy("length", "i", "j").cogroup(asked.groupBy("length", "i", "j")).applyInArrow(
        _search_block(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best vectors by inner product for every hundredth vector."""
    vectors = common.read_table(spark, source_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
