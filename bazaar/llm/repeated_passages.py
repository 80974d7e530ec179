"""Removal of passages that an earlier document already holds, with suffix arrays.

A byte goes if a ``MATCH``-byte string that covers it also starts in a document
with a smaller id.  Whole texts that an earlier document repeats go first.

Every such string holds an anchor: the ``GRAM``-byte piece of it with the
smallest hash.  Equal strings hold equal anchors at equal places, so only
anchors that occur in several documents matter, and the strings with equal
anchors are all that must meet in one shard.  A shard sorts the suffixes of its
regions by Larsson-Sadakane refinement, which ranks suffixes that begin with
one string alike, and so sees the smallest document of each string.  A region
repeated within an Arrow batch is settled there and sent once.  Should one
anchor's regions outgrow a shard's array, the shard builds several arrays and
merges them by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm import common

MATCH = 50
GRAM = 20
SHARD_REGIONS = 60_000        # regions a shard is planned for, most of them copies
ARRAY_BYTES = 1 << 21         # largest suffix array: places fit 21 bits


# ---------------------------------------------------------------- anchors

def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``MATCH``-byte strings of a slice, none across texts.

    Returns each anchor's hash and the first and the last start of its strings.
    """
    n = len(raw) - MATCH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    start = np.arange(len(raw) - GRAM + 1)
    hashes = common.span_hashes(raw, start, start + GRAM)
    least = hashes & np.uint64(0xFFFFFFFF00000000) | start.astype(np.uint64)     # leftmost among equals
    width, reach = MATCH - GRAM + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    whole = np.zeros(n + 1, np.int64)                                            # strings inside one text
    long = np.diff(offsets) >= MATCH
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - MATCH + 1, -1)
    start = np.flatnonzero(np.cumsum(whole[:-1]) > 0)
    place = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fresh = np.ones(len(place) + 1, bool)
    fresh[1:-1] = place[1:] != place[:-1]
    return hashes[place[fresh[:-1]]].view(np.int64), start[fresh[:-1]], start[fresh[1:]]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, _, raw, offsets in common.string_slices(batch.column(1)):
            hashes, first, last = anchors(raw, offsets)
            text = np.searchsorted(offsets, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(ids[row + text]), pa.array((first - offsets[text]) * MATCH + last - first)],
                ["f", "doc", "run"])


def _region_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of the strings with shared anchors; a region that a smaller id of the batch holds is a finding already."""
    for batch in batches:
        ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        texts, found = [t.encode() for t in batch.column(2).to_pylist()], batch.column(3)
        row = np.repeat(np.arange(len(texts)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
        run, f = (pc.struct_field(found.flatten(), name).to_numpy(zero_copy_only=False) for name in ("run", "f"))
        begin = run // MATCH
        end = begin + run % MATCH + MATCH
        whole = end <= np.array([len(t) for t in texts], np.int64)[row]      # rows may share an id, not a text
        row, f, begin, end = row[whole], f[whole], begin[whole], end[whole]
        region = np.empty(len(row), object)
        region[:] = [texts[r][a:b] for r, a, b in zip(row.tolist(), begin.tolist(), end.tolist())]
        kind, kinds = pd.factorize(region)
        least = np.full(len(kinds), np.iinfo(np.int64).max)
        np.minimum.at(least, kind, ids[row])
        settled = ids[row] > least[kind]
        # A settled region needs only its length: it is a repeat as a whole.
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (f, ids[row], versions[row], begin, np.where(settled, end - begin, 0))]
            + [pa.array(region, pa.binary(), mask=settled)], ["f", "doc", "version", "at", "repeat", "region"])


# ---------------------------------------------------------------- suffix arrays

def suffix_array(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's suffixes in the order of their first ``length`` bytes, and each place's rank.

    Larsson-Sadakane refinement: each pass sorts only the groups that are still
    tied, by the ranks reached ``h`` bytes further on, and doubles ``h``.  The
    last pass reaches no further than ``length``, so that suffixes have one
    rank just when they begin with the same string.
    """
    n = len(text)
    low = np.uint64(ARRAY_BYTES - 1)
    padded = np.concatenate([text, np.zeros(5, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for j in range(5):
        key = key << np.uint64(8) | padded[j:n + j]
    key = np.sort(key << np.uint64(21) | np.arange(n, dtype=np.uint64))
    order = (key & low).astype(np.int64)
    rank = np.zeros(n + length, np.int64)                # 0 beyond the end

    def settle(slots: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Rank tied suffixes by their group's first slot; returns the slots that stay tied."""
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        begin = np.flatnonzero(new)
        rank[order[slots]] = slots[begin][np.cumsum(new) - 1] + 1
        return slots[np.repeat(np.diff(np.append(begin, len(key))) > 1, np.diff(np.append(begin, len(key))))]

    tied, h = settle(np.arange(n), key >> np.uint64(21)), 5
    while h < length and len(tied):
        at, step = order[tied], min(h, length - h)
        key = np.sort(rank[at].astype(np.uint64) << np.uint64(42) | rank[at + step].astype(np.uint64) << np.uint64(21)
                      | at.astype(np.uint64))
        order[tied] = (key & low).astype(np.int64)
        tied, h = settle(tied, key >> np.uint64(21)), h + step
    return order, rank[:n]


class _Array:
    """Smallest document of every ``MATCH``-byte string in some regions."""

    def __init__(self, regions: list[bytes], docs: np.ndarray):
        self.text = np.frombuffer(b"".join(regions), np.uint8)
        length = np.array([len(r) for r in regions])
        self.begin = np.cumsum(length) - length
        self.owner = np.repeat(np.arange(len(regions)), length)
        self.inside = np.arange(len(self.text)) + MATCH <= np.repeat(self.begin + length, length)
        order, rank = suffix_array(self.text, MATCH)
        new = rank[order] == np.arange(1, len(order) + 1)
        self.group = (np.cumsum(new) - 1)[rank - 1]
        self.first = order[new]                                  # one place of each string, in order
        nobody = np.iinfo(np.int64).max
        self.least = np.minimum.reduceat(np.where(self.inside, docs[self.owner], nobody)[order], np.flatnonzero(new))

    def strings(self) -> np.ndarray:
        padded = np.concatenate([self.text, np.zeros(MATCH, np.uint8)])
        return np.lib.stride_tricks.sliding_window_view(padded, MATCH)[self.first].copy().view(f"V{MATCH}").reshape(-1)

    def merge(self, other: _Array) -> None:
        """Lower both arrays' smallest documents where they hold the same string, found by binary search."""
        mine, theirs = (np.array([bytes(x) for x in a.strings()], object) for a in (self, other))
        at = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
        same = np.flatnonzero(theirs[at] == mine)
        least = np.minimum(self.least[same], other.least[at[same]])
        self.least[same] = least
        other.least[at[same]] = least


def repeats(regions: list[bytes], docs: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs ``(region, first byte, end)`` covered by strings that a smaller document holds too."""
    if not regions:
        return []
    size = np.cumsum([len(r) for r in regions])
    part = (size - 1) // (ARRAY_BYTES - 4 * MATCH)
    cuts = np.searchsorted(part, np.arange(part[-1] + 2))
    arrays = [_Array(regions[a:b], docs[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
    for i, one in enumerate(arrays):
        for other in arrays[i + 1:]:
            one.merge(other)
    out = []
    for first, one in zip(cuts, arrays):
        hit = np.flatnonzero(one.inside & (one.least[one.group] < docs[first + one.owner]))
        if not len(hit):
            continue
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] > hit[:-1] + MATCH) | (one.owner[hit[1:]] != one.owner[hit[:-1]])
        begin = np.flatnonzero(new)
        last = hit[np.append(begin[1:], len(hit)) - 1]
        region = one.owner[hit[begin]]
        out += zip((first + region).tolist(), (hit[begin] - one.begin[region]).tolist(),
                   (last + MATCH - one.begin[region]).tolist())
    return out


def _shard(rows: pa.Table) -> pa.Table:
    """Repeated runs of a shard's regions, as places in their documents.

    Equal regions around one anchor are settled by their ids.  What remains is
    one region per anchor and text; only anchors with several differing regions
    need the arrays, as equal strings always share an anchor.
    """
    rows = rows.combine_chunks()
    table = pd.DataFrame({c: rows.column(c).to_numpy() for c in ("f", "doc", "version", "at", "repeat")})
    open_ = np.flatnonzero(table["repeat"] == 0)
    regions = rows.column("region").take(pa.array(open_))
    near = table.iloc[open_].assign(text=pd.factorize(regions.to_numpy(zero_copy_only=False))[0], row=np.arange(len(open_)),
                                    size=pc.binary_length(regions).to_numpy(zero_copy_only=False))
    least = near.groupby(["f", "text"])["doc"].transform("min")
    copies = near[near.doc > least]
    near = near[near.doc == least]
    near = near[near.groupby("f")["text"].transform("nunique") > 1]
    found = np.array(repeats(regions.take(pa.array(near.row)).to_pylist(), near.doc.to_numpy()), np.int64).reshape(-1, 3)
    whole = pd.concat([table[table["repeat"] > 0], copies.assign(repeat=copies["size"])])
    part = near.iloc[found[:, 0]]
    return pa.table({
        "doc": np.concatenate([whole.doc, part.doc]), "version": np.concatenate([whole.version, part.version]),
        "a": np.concatenate([whole["at"], part["at"] + found[:, 1]]),
        "b": np.concatenate([whole["at"] + whole["repeat"], part["at"] + found[:, 2]])})


# ---------------------------------------------------------------- documents

def _cut(raw: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and in how many runs."""
    kept, at, removed, runs = [], 0, 0, 0
    end = -1
    for a, b in sorted((s["a"], s["b"]) for s in spans or []):
        if a > end:
            runs += 1
            kept.append(raw[at:a])
            removed += b - a
        elif b > end:
            removed += b - end
        end = max(end, b)
        at = end
    kept.append(raw[at:])
    return b"".join(kept), removed, runs


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` per row of ``docs``.

    Null texts count as empty.  A row without a doc_id loses nothing and makes
    no other row lose anything; rows that share an id are no repeats of each
    other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    version = F.xxhash64("text").alias("version")
    long = docs.where(f"doc_id is not null and octet_length(text) >= {MATCH}")
    texts = common.stored(long.select("doc_id", version, F.octet_length("text").cast("long").alias("size"),
                                      F.unhex(F.sha2("text", 256)).alias("digest")), "text_digests")
    first = common.stored(texts.groupBy("digest").agg(F.min("doc_id").alias("first")), "first_texts")
    copies = (texts.join(first, "digest").where("doc_id > first")
              .selectExpr("doc_id as doc", "version", "0L as a", "size as b"))

    # Some copies may stay among the first texts; they are then found by their anchors once more.
    placed = (common.likely_among(long, first.select(F.col("first").alias("doc_id")))
              .mapInArrow(_anchor_rows, "f long, doc long, run long").repartition("f"))
    same = Window.partitionBy("f")
    shared = placed.select("*", F.min("doc").over(same).alias("x"), F.max("doc").over(same).alias("y")).where("x < y")
    places = common.stored(shared.groupBy(F.col("doc").alias("doc_id")).agg(
        F.collect_list(F.struct("run", "f")).alias("found"), F.count("*").alias("n")), "shared_anchors")
    shards = max(1, -(-(places.agg(F.sum("n")).first()[0] or 0) // SHARD_REGIONS))
    regions = (common.likely_among(long, places.select("doc_id")).join(places.drop("n").hint("merge"), "doc_id")
               .select("doc_id", version, "text", "found")
               .mapInArrow(_region_rows, "f long, doc long, version long, at long, repeat long, region binary"))
    # Findings meet nobody in a shard: dealt by document, those of a frequent passage don't crowd one task.
    shard = F.pmod(F.when(F.col("repeat") > 0, F.xxhash64("doc")).otherwise(F.col("f")), F.lit(shards))
    found = regions.groupBy(shard.alias("shard")).applyInArrow(
        lambda rows: _shard(rows), "doc long, version long, a long, b long")
    spans = common.stored(found.union(copies).groupBy(F.col("doc").alias("doc_id"), "version").agg(
        F.collect_set(F.struct("a", "b")).alias("spans")), "repeated_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            parts = [_cut(t, s) for t, s in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p[0] for p in parts], pa.binary())]
                + [pa.array(x, pa.int64()) for x in ([len(t) for t in texts], [p[1] for p in parts], [p[2] for p in parts])],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.withColumn("version", version).join(spans.hint("merge"), ["doc_id", "version"], "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's bytes outside 50-byte strings that a document with a smaller id holds."""
    kept = drop_repeats(common.read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
