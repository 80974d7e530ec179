"""Token files: the ids of whole texts in document order, packed by a range asymmetric numeral system.

A token file folder is a Parquet table, one row per *segment*: the ids of
consecutive whole documents, about ``SEGMENT`` of them.  A segment holds

* ``part``, ``first``, ``n_tokens``: file number, place of its first id in that file, number of ids;
* ``doc_ids``, ``lengths``: its documents, in order;
* ``symbols``, ``weights``: the static frequency table that all its blocks share;
* ``words``: 32-bit code words; ``offsets`` and ``states``: per block, a checkpoint from which it decodes
  without the others; ``checksums``: per block, the CRC-32 of its ids.

A block is coded by ``LANES`` interleaved states, and numpy codes all lanes of
all blocks of a segment at once.  Files follow ascending document id.  Spark
writes them, so a lost executor costs only its own tasks, and any file system works.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm import common
from bazaar.session import run_folder

SEGMENT = 1 << 22          # ids after which a segment ends, at the end of a document
BLOCK = 1 << 16            # ids in a block
LANES = 64                 # interleaved states of a block
SCALE = 20                 # weights of a frequency table sum to 2**SCALE
LOW = np.uint64(1 << 31)   # states lie in [2**31, 2**63)
WORD = np.uint64(32)

SCHEMA = ("part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, symbols binary, "
          "weights binary, words binary, offsets array<long>, states binary, checksums array<long>")


# ---------------------------------------------------------------- coding of one segment

def weights_of(counts: np.ndarray) -> np.ndarray:
    """Positive integer weights close to ``counts`` in proportion, with the sum 2**SCALE."""
    free = (1 << SCALE) - len(counts)
    if free < 0:
        raise ValueError(f"more than {1 << SCALE} different ids in one segment")
    weights = 1 + counts * free // counts.sum()
    weights[np.argmax(weights)] += (1 << SCALE) - weights.sum()
    return weights


def pack(ids: np.ndarray) -> dict:
    """Code the ids (at least one) of a segment; returns its coded columns."""
    blocks = -(-len(ids) // BLOCK)
    steps = -(-len(ids) // (blocks * LANES))
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places, counts = np.searchsorted(symbols, np.arange(len(counts)))[ids], counts[symbols]
    fill = np.full(blocks * steps * LANES - len(ids), np.argmax(counts))
    grid = np.concatenate([places, fill]).reshape(blocks, steps, LANES)
    weights = weights_of(counts)
    starts = (np.cumsum(weights) - weights).astype(np.uint64)
    wide = weights.astype(np.uint64)
    limits = wide << np.uint64(63 - SCALE)
    state = np.full((blocks, LANES), LOW)
    words, owners = [], []
    for step in range(steps - 1, -1, -1):              # coded backwards, so that it decodes forwards
        symbol = grid[:, step]
        weight = wide[symbol]
        full = state >= limits[symbol]
        words.append(state[full].astype(np.uint32))
        owners.append(np.nonzero(full)[0])
        state = np.where(full, state >> WORD, state)
        quotient = state // weight
        state = (quotient << np.uint64(SCALE)) + (state - quotient * weight) + starts[symbol]
    owner = np.concatenate(owners[::-1])
    order = np.argsort(owner, kind="stable")
    size = steps * LANES
    return {
        "symbols": symbols.astype("<u4").tobytes(), "weights": weights.astype("<u4").tobytes(),
        "words": np.concatenate(words[::-1])[order].astype("<u4").tobytes(),
        "offsets": np.searchsorted(owner[order], np.arange(blocks)).tolist(), "states": state.astype("<u8").tobytes(),
        "checksums": [zlib.crc32(ids[b * size:(b + 1) * size].astype("<u4")) for b in range(blocks)],
    }


def unpack(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of blocks ``first`` to ``last`` (exclusive; default all) of a segment, from their checkpoints.

    Raises ValueError when a block does not match its checksum.
    """
    blocks = len(segment["offsets"])
    last = blocks if last is None else last
    steps = -(-segment["n_tokens"] // (blocks * LANES))
    symbols = np.frombuffer(segment["symbols"], "<u4")
    weights = np.frombuffer(segment["weights"], "<u4").astype(np.int64)
    words = np.append(np.frombuffer(segment["words"], "<u4"), 0).astype(np.uint64)
    at = np.array(segment["offsets"][first:last])[:, None]
    state = np.frombuffer(segment["states"], "<u8").reshape(blocks, LANES)[first:last].astype(np.uint64)
    slots = np.repeat(np.arange(len(symbols)), weights)
    wide, starts = weights.astype(np.uint64), (np.cumsum(weights) - weights).astype(np.uint64)
    out = np.empty((last - first, steps, LANES), "<u4")
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        symbol = slots[slot.astype(np.int64)]
        out[:, step] = symbols[symbol]
        state = wide[symbol] * (state >> np.uint64(SCALE)) + slot - starts[symbol]
        low = state < LOW
        taken = np.cumsum(low, axis=1)
        state = np.where(low, (state << WORD) | words[np.where(low, at + taken - 1, -1)], state)
        at = at + taken[:, -1:]
    size = steps * LANES
    ids = out.reshape(-1)[:segment["n_tokens"] - first * size]
    for block in range(first, last):
        if zlib.crc32(ids[(block - first) * size:(block - first + 1) * size]) != segment["checksums"][block]:
            raise ValueError(f"block {block} of a token file does not match its checksum")
    return ids


# ---------------------------------------------------------------- ids of texts

# A byte-level tokenizer always starts a new piece at a single space or line
# break that a visible character follows.  "<" is left out, as it may start a
# special token, which takes part of the white space before it away.
VISIBLE = "[!-;=-~\u00a1-\u167f]"
CUT = re.compile(f"(?=[ \n]{VISIBLE})")
ROUGH = re.compile(f"[ \n](?!{VISIBLE})")
MEMO_PIECES = 600_000      # pieces in each half of the memo
LONG_PIECE = 200
TEXT_BYTES = 6 << 20       # texts encoded at once


class PieceEncoder:
    """Ids from a byte-level tokenizer of the tokenizers library, which sees every different piece once.

    Texts are cut where the tokenizer itself always cuts, and the ids of the
    pieces are kept in a memo of bounded size.  New pieces go to the tokenizer
    joined to one text; the byte lengths of its tokens tell them apart again.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"       # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():                  # one character stands for one byte
            self.widths[i] = len(token)
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def cut(text: str) -> list[str]:
        """The first piece as it is, then the others; of those, one without a line break in front had a space there."""
        if ROUGH.search(text):
            first, *others = CUT.split(text)
            return [first, *(p[1:] if p[0] == " " else p for p in others)]
        return text.replace("\n", " \n").split(" ")

    def learn(self, pieces: set[str]) -> None:
        """Put the ids of pieces that follow a first one into the memo."""
        if len(self.memo) > MEMO_PIECES:                     # what is still in use moves on from the older half
            self.memo, self.older = {}, self.memo
        fresh = pieces - self.memo.keys()
        known = fresh & self.older.keys()
        self.memo.update((p, self.older[p]) for p in known)
        fresh -= known
        rare = [p for p in fresh if "<" in p or len(p) > LONG_PIECE]
        self.memo.update(zip(rare, self.alone([p if p[0] == "\n" else " " + p for p in rare])))
        plain = list(fresh.difference(rare))
        if plain:
            whole = [p if p[0] == "\n" else " " + p for p in plain]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(whole)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(p.encode()) for p in whole])
            cuts = (4 * (np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            self.memo.update(zip(plain, map(data.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [self.cut(t) for t in texts]
        firsts = self.alone([pieces.pop(0) for pieces in split])
        self.learn(set().union(*split))
        get = self.memo.__getitem__
        return [first + b"".join(map(get, pieces)) for first, pieces in zip(firsts, split)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_file)


# ---------------------------------------------------------------- Spark jobs

def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, to a new token file folder.

    Documents are in ascending ``doc_id`` (null first; equal ids by text).  A
    null text counts as empty, other columns are ignored, and a repeated row is
    written again.  ``tokenizer_file`` is a byte-level file of the tokenizers library
    at a path that every executor can read.  A task holds one segment, which
    is longer than ``SEGMENT`` only if one document is.
    """
    end = np.array([end_id], "<u4").tobytes()
    parts = common.default_partitions(docs.sparkSession)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        pieces: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), "<u4")
            row = {"part": part, "first": first, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(p) // 4 for p in pieces], **pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

        size = 0
        for batch in batches:
            for a, b, _, _ in common.string_slices(batch.column(1), TEXT_BYTES):
                found = encoder.encode(batch.column(1).slice(a, b - a).to_pylist())
                for doc_id, ids in zip(batch.column(0).slice(a, b - a).to_pylist(), found):
                    doc_ids.append(doc_id)
                    pieces.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT:
                        yield segment()
                        first, size, doc_ids, pieces = first + size, 0, [], []
        if pieces:
            yield segment()

    ordered.mapInArrow(run, SCHEMA).write.parquet(folder)


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in SCHEMA.split(", "))])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token file folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit, end id included).

    Every segment decodes on its own.  The starts of the files are broadcast:
    one number per file.
    """
    segments = spark.read.schema(SCHEMA).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = unpack(row).tobytes()
                starts = ends - lengths
                rows = max(1, common.SLICE_BYTES * len(lengths) // len(data))
                for a in range(0, len(lengths), rows):
                    z = slice(a, a + rows)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["part"]] * len(lengths[z]), pa.int32()), pa.array(row["doc_ids"][z], pa.int64()),
                        pa.array(row["first"] + starts[z]), pa.array(lengths[z]),
                        pa.array([data[4 * s:4 * e] for s, e in zip(starts[z].tolist(), ends[z].tolist())], pa.binary()),
                    ], names=["part", "doc_id", "first", "n_tokens", "ids"])

    found = segments.mapInArrow(run, "part int, doc_id long, first long, n_tokens long, ids binary")
    return (found.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, number and CRC-32 of every document's ids, as read back from its token files."""
    folder = run_folder(spark, "token_files")
    write_tokens(common.read_table(spark, source_dir, "documents"), default_tokenizer(), folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
