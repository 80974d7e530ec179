"""Byte-pair encoding and decoding of texts with a frequent-word lexicon.

A tokenizer file (JSON of the ``tokenizers`` library: BPE with a word-end
suffix over byte-level characters) fixes the result.  The corpus fixes only
the speed: the most frequent words of all its texts are merged once and
compiled, with their ids, into a minimal acyclic transducer.  States with equal
continuations are shared, and numbers on the arcs add up to a word's place in
the table of id sequences.  The transducer is one file of integers, handed out
by Spark and memory-mapped by every worker; words it does not hold go through
the exact merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import common
from bazaar.session import run_folder
from bazaar.sources.files import write_bytes

COUNTED_CHUNKS = 100_000      # distinct pieces of text that a task counts before it hands them on
LEXICON_WORDS = 200_000       # words compiled into the transducer
MEMO_CHUNKS = 50_000          # looked-up pieces of text in each half of a worker's memo
PART_BYTES = 256 << 10        # text cut into Python strings at once, which take many times its size
LONG_WORD = 500               # bytes from which merges are picked from a heap


# Character classes of split patterns and what the standard module offers for them.
STANDARD_CLASSES = ((r"[^\s\p{L}\p{N}]+", r"(?:[^\s\w]|[_\x1c-\x1f])+"), (r"[\p{L}]+", r"[^\W\d_]+"), (r"[\p{N}]", r"\d"))


# ---------------------------------------------------------------- the tokenizer file

def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte value."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class Tokenizer:
    """Vocabulary, merge ranks and word splitting of one tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        suffix = model["end_of_word_suffix"] or ""
        characters = byte_characters()
        self.first = [self.vocab[c] for c in characters]
        self.last = [self.vocab[c + suffix] for c in characters]
        self.pairs = {self.vocab[x] << 32 | self.vocab[y]: rank for rank, (x, y) in enumerate(pairs)}
        self.merged = [self.vocab[x + y] for x, y in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(pattern)
        # The standard module is faster and splits alike where every number is a decimal digit.
        for wide, plain in STANDARD_CLASSES:
            pattern = pattern.replace(wide, plain)
        # Words start it: no other alternative can begin with a letter.
        self.plain_word = None if r"\p" in pattern else re.compile(r"[^\W\d_]+|" + pattern)
        self.tokens = {i: t.encode() for t, i in [*self.vocab.items(), *self.special.items()]}

    def chunks(self, text: str) -> list[str]:
        """Composed text, lower-cased character by character, cut at white space (no word spans it)."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):    # white space to Python, not to the pattern
            return regex.split(r"\s+", text)
        return text.split()

    def words(self, chunk: str) -> list[str]:
        plain = chunk.isascii() or not any(c.isnumeric() and not c.isdecimal() for c in chunk)
        return (self.plain_word or self.word if plain else self.word).findall(chunk)

    def merge(self, word: str) -> list[int]:
        """Ids of one word by the exact merges: lowest rank first, leftmost first."""
        raw = word.encode()
        ids = [self.first[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        if len(ids) >= LONG_WORD:
            return self.merge_long(ids)
        rank_of, none = self.pairs.get, len(self.pairs)
        ranks = [rank_of(x << 32 | y, none) for x, y in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i] = self.merged[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(ids[i - 1] << 32 | ids[i], none)
            if i < len(ranks):
                ranks[i] = rank_of(ids[i] << 32 | ids[i + 1], none)
        return ids


    def merge_long(self, ids: list[int]) -> list[int]:
        """The same merges with a heap of pairs over linked positions: n log n steps for n ids."""
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                rank = self.pairs.get(ids[i] << 32 | ids[after[i]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, x, y = heapq.heappop(heap)
            j = after[i]
            if j < 0 or ids[i] != x or ids[j] != y:          # merged otherwise in the meantime
                continue
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            after[j] = -1
            offer(before[i])
            offer(i)
        return [x for x in ids if x >= 0]


@lru_cache(maxsize=4)
def _tokenizer(text: str) -> Tokenizer:
    return Tokenizer(text)


# ---------------------------------------------------------------- the transducer

class Lexicon:
    """A minimal acyclic transducer from words (bytes) to id sequences, in flat integer arrays."""

    NAMES = ("arcs", "target", "number", "final", "start", "ids")

    def __init__(self, **arrays: np.ndarray):
        for name in self.NAMES:
            setattr(self, name, arrays[name])

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, list[int]]]) -> Lexicon:
        """Build from words in ascending byte order, each with its ids."""
        register: dict[tuple, int] = {}
        held: list[int] = []                     # words below each state

        def freeze(arcs: list, final: bool) -> int:
            key = (final, tuple(arcs))
            if key not in register:
                register[key] = len(held)
                held.append(final + sum(held[s] for _, s in arcs))
            return register[key]

        path: list[list] = [[[], False]]         # open states along the last word
        last, start, ids = b"", [0], []

        def close(depth: int) -> None:
            while len(path) - 1 > depth:
                state = freeze(*path.pop())
                path[-1][0].append((last[len(path) - 1], state))

        for word, sequence in entries:
            close(len(os.path.commonprefix([last, word])))
            path.extend([[], False] for _ in range(len(word) - len(path) + 1))
            path[-1][1] = True
            last = word
            ids.extend(sequence)
            start.append(len(ids))
        close(0)
        root = freeze(*path.pop())
        arcs, target, number, final = [], [], [], np.zeros(len(held), np.int64)
        for (is_final, outgoing), state in register.items():
            final[state] = is_final
            before = int(is_final)
            for byte, child in outgoing:
                arcs.append(state * 256 + byte)
                target.append(child)
                number.append(before)
                before += held[child]
        order = np.argsort(arcs)
        take = lambda values: np.array(values, np.int64)[order]
        return cls(arcs=take(arcs), target=take(target), number=take(number),
                   final=np.append(final, root), start=np.array(start), ids=np.array(ids, "<u4"))

    def to_bytes(self) -> bytes:
        arrays = [getattr(self, name).astype("<i8") for name in self.NAMES]
        return b"".join(a.tobytes() for a in [np.array([len(a) for a in arrays], "<i8"), *arrays])

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        flat = np.asarray(np.memmap(path, "<i8", "r"))
        ends = len(cls.NAMES) + np.concatenate([[0], np.cumsum(flat[:len(cls.NAMES)])])
        return cls(**{name: flat[a:b] for name, a, b in zip(cls.NAMES, ends, ends[1:])})

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the table of id sequences, or -1; all words advance together."""
        length = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(length) - length
        state, place = np.full(len(words), self.final[-1]), np.zeros(len(words), np.int64)
        live = np.arange(len(words))
        for depth in range(int(length.max(initial=0))):
            live = live[length[live] > depth]
            key = state[live] * 256 + raw[begin[live] + depth]
            at = np.minimum(np.searchsorted(self.arcs, key), max(len(self.arcs) - 1, 0))
            known = self.arcs[at] == key if len(self.arcs) else np.zeros(len(live), bool)
            state[live[~known]] = -1
            live, at = live[known], at[known]
            place[live] += self.number[at]
            state[live] = self.target[at]
            if not len(live):
                break
        return np.where((state >= 0) & (self.final[np.maximum(state, 0)] == 1), place, -1)


@lru_cache(maxsize=4)
def _lexicon(name: str) -> Lexicon:
    return Lexicon.mapped(SparkFiles.get(name))


class Encoder:
    """Ids of texts through the lexicon, else the exact merges; keeps a bounded memo of chunks."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon):
        self.tokenizer, self.lexicon, self.memo, self.older = tokenizer, lexicon, {}, {}
        self.ids, self.start = lexicon.ids.astype("<u4").tobytes(), (4 * lexicon.start).tolist()

    def learn(self, chunks: Iterable[str]) -> None:
        if len(self.memo) > MEMO_CHUNKS:          # what is still in use moves on from the older half
            self.memo, self.older = {}, self.memo
        wanted = set(chunks).difference(self.memo)
        self.memo.update((c, self.older[c]) for c in wanted.intersection(self.older))
        fresh = list(wanted.difference(self.older))
        split = [self.tokenizer.words(c) for c in fresh]
        places = iter(self.lexicon.places([w.encode() for words in split for w in words]).tolist())
        ids, start, merge = self.ids, self.start, self.tokenizer.merge
        for chunk, words in zip(fresh, split):
            found = [ids[start[place]:start[place + 1]] if place >= 0 else struct.pack(f"<{len(m := merge(word))}I", *m)
                     for word, place in zip(words, places)]
            self.memo[chunk] = b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        t = self.tokenizer
        split = [t.special_split.split(x) if "<" in x else [x] for x in texts]
        chunks = [[t.chunks(part) if i % 2 == 0 else part for i, part in enumerate(parts)] for parts in split]
        self.learn(c for parts in chunks for part in parts[::2] for c in part)
        get = self.memo.__getitem__
        return [b"".join(b"".join(map(get, part)) if i % 2 == 0 else np.uint32(t.special[part]).tobytes()
                         for i, part in enumerate(parts)) for parts in chunks]


# ---------------------------------------------------------------- Spark jobs

def _released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass batches on; then free what the task cached, as idle Python workers keep their memory."""
    try:
        yield from batches
    finally:
        _tokenizer.cache_clear()
        _lexicon.cache_clear()
        pa.default_memory_pool().release_unused()


def _slices(column: pa.Array) -> Iterator[list[str]]:
    for first, last, _, _ in common.string_slices(column, PART_BYTES):
        yield [x or "" for x in column.slice(first, last - first).to_pylist()]


def build_lexicon(texts: DataFrame, spec: str) -> str:
    """Compile frequent words of the ``text`` column; returns the name under which workers find the file.

    Words are counted over all rows; the lexicon changes the speed of
    encoding, never its result.
    """
    spark = texts.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)

        def words(chunks: Counter) -> pa.RecordBatch:
            seen = Counter()
            for chunk, n in chunks.items():
                for word in tokenizer.words(chunk):
                    seen[word] += n
            return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        chunks = Counter()
        for batch in batches:
            for part in _slices(batch.column(0)):
                for text in part:
                    chunks.update(tokenizer.chunks(text))
                if len(chunks) > COUNTED_CHUNKS:
                    yield words(chunks)
                    chunks.clear()
        yield words(chunks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"word": [w.encode() for w in words],
                                              "ids": [tokenizer.merge(w) for w in words]})

    frequent = (texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                .where("n > 1").orderBy(F.desc("n"), "word").limit(LEXICON_WORDS).select("word"))
    rows = frequent.repartition(common.default_partitions(spark)).mapInArrow(
        merge, "word binary, ids array<long>").collect()
    entries = sorted((bytes(r.word), r.ids) for r in rows)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{run_folder(spark, 'lexicon')}/{name}"
    write_bytes(spark, path, Lexicon.compile(entries).to_bytes())
    spark.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``ids``: the text's token ids, little-endian unsigned 32-bit.

    Null texts encode like empty ones; all rows and columns stay.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    name = build_lexicon(docs.select("text"), spec)
    schema = docs.select("*", F.lit(b"").alias("ids")).schema
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_tokenizer(spec), _lexicon(name))
        for batch in batches:
            ids = [x for part in _slices(batch.column(at)) for x in encoder.encode(part)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=schema.names)

    return docs.mapInArrow(lambda batches: _released(run(batches)), schema)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``ids`` as the tokenizer file writes them, parted by spaces."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    schema = encoded.select("*", F.lit("").alias("decoded")).schema
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokenizer(spec).tokens.__getitem__
        for batch in batches:
            texts = [b" ".join(map(token, np.frombuffer(x, "<u4").tolist())).decode()
                     for x in (v.as_buffer() or b"" for v in batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(lambda batches: _released(run(batches)), schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    docs = common.read_table(spark, source_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, default_tokenizer()).drop("text"), default_tokenizer())
    return both.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
