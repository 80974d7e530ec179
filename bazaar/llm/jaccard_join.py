"""Similarity join of texts on word n-grams, with PartEnum signatures.

A text's set holds its distinct ``words``-word shingles.  Two texts link when
the Jaccard similarity of their sets reaches ``similarity`` (an integer
percentage, compared in integers, so no rounding decides).

How pairs are found without comparing all of them:

* Sets are grouped into size bands in which similar sets are at most one band
  apart.  Within a pair of neighbouring bands, similar sets differ in at most
  ``k`` elements, ``k`` following from the band's sizes.
* The element domain is split by hash into ``n1`` partitions of ``parts``
  sub-partitions.  Two sets that differ in at most ``k`` elements leave some
  partition with at most one difference, so they agree on all but one of its
  sub-partitions.  Each choice of the sub-partition left out gives one
  signature, and similar sets share at least one.
* Spare partitions are added so that the shared signature can be one over a
  non-empty part of the set; the rare set with more empty parts than spares
  also emits the signatures of its empty parts.  No similar pair is lost.

Signatures repeated within an Arrow batch are linked there and sent once, so a
very common text costs each task one row.  Texts that share signatures form
candidate clusters.  A cluster too large for one block is divided again by
longer signatures, which unlike texts with a shared passage seldom have in
common, and which similar sets share just as surely.  Each cluster's sets are
then compared exactly, in blocks of bounded size, and only one link per text
and block leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import common
from bazaar.llm.common import mix64

BLOCK_SHINGLES = 1_000_000     # shingles of one block of a candidate cluster
LONGER = 2                     # factor on the sub-partitions for signatures that divide a large cluster
_ORDER = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a slice, and where each text's begin.

    ``A-Z`` is lower-cased and words are runs without ASCII white space.  A
    text of fewer than ``words`` words has one shingle, its whole sequence;
    one without words has none.
    """
    raw = common.LOWER[raw]
    starts, ends, first = common.word_spans(raw, offsets)
    hashes = common.span_hashes(raw, starts, ends)
    count = np.diff(first)
    text_end = np.repeat(first[1:], count)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for j in range(words):
        nxt = np.minimum(at + j, max(len(hashes) - 1, 0))
        total += np.where(at + j < text_end, hashes[nxt] if len(hashes) else 0, np.uint64(0)) * _ORDER[j]
    keep = (at + words <= text_end) | (at == np.repeat(first[:-1], count)) & np.repeat(count < words, count)
    shingles = mix64(total[keep])
    per_text = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[bounds[:-1][per_text > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return shingles[fresh], kept[bounds]


class Bands:
    """Size bands and, for each pair of neighbouring bands, the partition counts."""

    def __init__(self, similarity: int, parts: int, largest: int):
        edges = [1]
        while edges[-1] <= largest + 1:
            edges.append(edges[-1] * 100 // similarity + 1)
        edges.append(edges[-1] * 100 // similarity + 1)
        self.edges = np.array(edges)
        low = self.edges[1:] - 1                       # largest size in the band
        high = low * 100 // similarity                 # largest size it can link with
        self.k = (low + high) * (100 - similarity) // (100 + similarity)
        need = self.k // 2
        size = np.maximum(self.edges[:-1], 1)
        share = (parts - 1) / parts * size / (need + 1)
        weak = parts * np.exp(-share) * (need + 1)     # partitions expected to have an empty choice
        self.n1 = need + 1 + np.ceil(weak + 3 * np.sqrt(weak)).astype(int)
        self.spare = self.n1 - need                    # agreeing partitions that similar sets have


def signatures(sets: np.ndarray, bounds: np.ndarray, bands: Bands, parts: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of each set and the set's index in the slice."""
    size = np.diff(bounds)
    band = np.searchsorted(bands.edges, size, "right") - 1
    out, owner = [], []
    for back in (0, 1):                                # the pair a set opens, and the one it closes
        unit = band - back
        use = (size > 0) & (unit >= 0)
        use &= bands.k[np.maximum(unit, 0)] > 0        # no difference allowed: only equal sets, linked apart
        if not use.any():
            continue
        n1 = np.where(use, bands.n1[np.maximum(unit, 0)], 0)
        base = np.concatenate([[0], np.cumsum(n1)])
        member = np.repeat(np.arange(len(size)), np.where(use, size, 0))
        element = sets[np.repeat(use, size)]
        place = mix64(element ^ np.uint64(0x5851F42D4C957F2D))
        part = (place % n1[member].astype(np.uint64)).astype(np.int64) + base[member]
        sub = ((place >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
        cells = np.zeros((base[-1], parts), np.uint64)
        np.add.at(cells.reshape(-1), part * parts + sub, element)
        rest = cells.sum(axis=1, dtype=np.uint64)[:, None] - cells     # without one sub-partition
        holder = np.repeat(np.arange(len(size)), n1)
        empty = rest == 0
        weak = np.bincount(holder, weights=empty.any(axis=1), minlength=len(size))
        trusted = weak < bands.spare[np.maximum(unit, 0)]
        keep = ~(empty & trusted[holder][:, None])
        tag = ((unit[holder].astype(np.uint64) << np.uint64(40))
               + (np.arange(base[-1]) - base[holder]).astype(np.uint64) * np.uint64(parts))
        key = rest + mix64(tag[:, None] + np.arange(parts, dtype=np.uint64))
        out.append(mix64(key[keep]))
        owner.append(np.repeat(holder, parts)[keep.reshape(-1)])
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(out), np.concatenate(owner)


def _set_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, one, two = [], [], []
        for _, _, raw, offsets in common.string_slices(batch.column(1)):
            sets, bounds = shingle_sets(raw, offsets, words)
            for values, into in ((sets, one), (mix64(sets + np.uint64(1)), two)):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                into.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
            size.append(np.diff(bounds))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0)] + [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64))
                                 for x in (size, one, two)], ["doc_id", "n_shingles", "h1", "h2"])


def _signature_rows(batches: Iterator[pa.RecordBatch], words: int, similarity: int, parts: int,
                    largest: int) -> Iterator[pa.RecordBatch]:
    bands = Bands(similarity, parts, largest)
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        found, owners = [], []
        for row, _, raw, offsets in common.string_slices(batch.column(1)):
            sets, bounds = shingle_sets(raw, offsets, words)
            s, o = signatures(sets, bounds, bands, parts)
            found.append(s)
            owners.append(ids[o + row])
        if not found:
            continue
        sig, doc = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(sig, kind="stable")
        sig, doc = sig[order].view(np.int64), doc[order]
        again = np.zeros(len(sig), bool)
        again[1:] = sig[1:] == sig[:-1]
        near = np.unique(np.stack([doc[1:][again[1:]], doc[:-1][again[1:]]], axis=1), axis=0) \
            if again.any() else np.zeros((0, 2), np.int64)
        first = ~again
        none = np.zeros(first.sum() + len(near), bool)
        none[:first.sum()] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([sig[first], near[:, 0]])),
             pa.array(np.concatenate([doc[first], near[:, 0]])),
             pa.array(np.concatenate([doc[first], near[:, 1]]), mask=none)], ["sig", "a", "b"])


def linked_in_block(ids: np.ndarray, sets: np.ndarray, bounds: np.ndarray, similarity: int
                    ) -> list[tuple[int, int]]:
    """Links that connect every pair of similar sets of a block, one per set at most.

    One set at a time is compared with all others, until the sets that had no
    turn all belong to one component: links among those change nothing.
    """
    n = len(ids)
    size = np.diff(bounds)
    _, element = np.unique(sets, return_inverse=True)
    inside = np.zeros(element.max() + 1 if len(element) else 1, bool)
    label, waiting, largest = np.arange(n), np.ones(n, bool), -1
    while (waiting & (label != largest)).any():
        i = int(np.argmax(waiting & (label != largest)))
        waiting[i] = False
        own = element[bounds[i]:bounds[i + 1]]
        inside[own] = True
        common_n = np.add.reduceat(inside[element], bounds[:-1], dtype=np.int64)
        inside[own] = False
        near = 100 * common_n >= similarity * (size[i] + size - common_n)
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
            largest = int(np.argmax(np.bincount(label)))
    return [(int(ids[i]), int(ids[c])) for i, c in enumerate(label) if i != c]


def _verify(words: int, similarity: int):
    def block(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, sets, sizes = rows.column("doc_id").to_numpy(), [], []
        for _, _, raw, offsets in common.string_slices(rows.column("text")):
            values, bounds = shingle_sets(raw, offsets, words)
            sets.append(values)
            sizes.append(np.diff(bounds))
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        links = linked_in_block(ids, np.concatenate(sets), bounds, similarity)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return block


def _sharing(docs: DataFrame, words: int, similarity: int, parts: int, largest: int) -> DataFrame:
    """Components of the documents that share signatures: ``node`` and ``component``."""
    rows = docs.mapInArrow(lambda it: _signature_rows(it, words, similarity, parts, largest), "sig long, a long, b long")
    chained = rows.selectExpr("a", "coalesce(b, lag(a) over (partition by sig order by b nulls first, a)) as b")
    return common.components(chained.where("b is not null"))


def _candidates(docs: DataFrame, classes: DataFrame, words: int, similarity: int, parts: int, largest: int,
                block: int) -> DataFrame:
    """``doc_id``, ``n`` (shingles) and ``cluster`` of one document per distinct set that may have similar ones."""
    def members(clusters: DataFrame, of: DataFrame) -> DataFrame:
        return common.stored(of.join(clusters, F.col("doc_id") == F.col("node"))
                             .select("doc_id", "n", F.col("component").alias("cluster")), "candidates")

    sets = classes.select(F.col("first_id").alias("doc_id"), "n")
    found = members(_sharing(docs, words, similarity, parts, largest), sets)
    large = found.groupBy("cluster").agg(F.sum("n").alias("all")).where(F.col("all") > block).select("cluster")
    again = common.stored(found.join(large, "cluster").select("doc_id", "n"), "large_clusters")
    if again.isEmpty():
        return found
    # Similar sets share a cluster, so all partners of a member are members too.
    texts = common.likely_among(docs, again).join(again.select("doc_id").hint("merge"), "doc_id", "left_semi")
    divided = _sharing(texts, words, similarity, parts * LONGER, largest)
    return found.join(large, "cluster", "left_anti").select("doc_id", "n", "cluster").union(members(divided, again))


def jaccard_classes(docs: DataFrame, words: int = 5, similarity: int = 80, parts: int = 2,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the row's
    own included.  Null and empty texts have no shingles and link with
    nothing; rows with a null doc_id keep a null component; repeated doc_ids
    count as one document if their texts agree.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = common.stored(docs.mapInArrow(
        lambda it: _set_rows(it, words), "doc_id long, n_shingles long, h1 long, h2 long"), "shingle_sets")
    named = sets.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"))
    largest = sets.agg(F.max("n_shingles")).first()[0] or 0

    # One row per distinct set of a candidate cluster, dealt to blocks of bounded size.
    members = _candidates(docs.where("doc_id is not null"), classes, words, similarity, parts, largest, block_shingles)
    sizes = members.groupBy("cluster").agg(
        F.count("*").alias("sets"), F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (members.join(sizes.where("sets > 1"), "cluster")
             .withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    # The list of candidates grows with the corpus, so it is merged with the texts, never broadcast.
    links = (dealt.hint("merge").join(common.likely_among(docs, members.join(sizes.where("sets > 1"), "cluster")), "doc_id")
             .groupBy("cluster", "i", "j").applyInArrow(_verify(words, similarity), "a long, b long"))
    joined = common.components(links)

    found = (classes.join(joined, F.col("first_id") == F.col("node"), "left")
             .select("h1", "h2", F.coalesce("component", "first_id").alias("component_id")))
    return (sets.join(found, ["h1", "h2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents joined on 3-word shingles at a Jaccard similarity of 0.9: one row per document."""
    return jaccard_classes(common.read_table(spark, source_dir, "documents"), words=3, similarity=90, parts=3)
