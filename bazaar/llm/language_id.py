"""Language identification with language-bitmask n-gram filters.

Training counts 4-byte n-grams per language and enters each language's
frequent ones into a Bloom filter.  The filters of all languages lie bit-sliced
in one table: slot ``i`` holds the bit of every language, so two lookups and one
AND return all languages that contain an n-gram.  A text is decided by the
number of its n-grams that each language contains, corrected for the share
that the language's filter would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import common

UNDETERMINED = "und"
LANGUAGE_GRAMS = 12_000       # most frequent n-grams kept per language
TABLE_BITS = 18
SLICE_BYTES = 2 << 20         # text whose n-grams are looked up at once

_CLEAN = common.LOWER.copy()
_CLEAN[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _grams(raw: np.ndarray) -> np.ndarray:
    """The 4-byte n-gram that starts at each byte: lower case, everything but letters a space."""
    text = _CLEAN[np.concatenate([raw, np.full(3, 32, np.uint8)])].astype(np.uint32)
    return text[:-3] | text[1:-2] << np.uint32(8) | text[2:-1] << np.uint32(16) | text[3:] << np.uint32(24)


def _padded(column: pa.Array) -> pa.Array:
    """Texts between spaces, so that no n-gram spans two texts unnoticed."""
    text = pc.fill_null(column.cast(pa.large_string()), "")
    blank = pa.scalar("  ", pa.large_string())
    return pc.binary_join_element_wise(blank, text, blank, pa.scalar("", pa.large_string()))


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint32(32 - TABLE_BITS)
    return (grams * np.uint32(0x9E3779B1)) >> shift, (grams * np.uint32(0x85EBCA77) ^ grams >> np.uint32(7)) >> shift


@dataclass
class LanguageModel:
    languages: list[str]      # most training texts first; a tie goes to the earlier
    table: np.ndarray         # uint64 per slot, bit l for language l
    chance: np.ndarray        # share of unknown n-grams each language's filter claims

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        names, scores = [], []
        for _, _, raw, offsets in common.string_slices(_padded(column), SLICE_BYTES):
            grams = _grams(raw)
            one, two = _slots(grams)
            holders = self.table[one] & self.table[two]
            real = grams != 0x20202020
            total = np.add.reduceat(real, offsets[:-1], dtype=np.int64)
            hits = np.stack([np.add.reduceat((holders >> np.uint64(l) & np.uint64(1)).astype(bool) & real,
                                             offsets[:-1], dtype=np.int64) for l in range(len(self.languages))], axis=1)
            sure = np.maximum((hits - total[:, None] * self.chance) / (1 - self.chance), 0)
            best = sure.argmax(axis=1)
            top = np.sort(sure, axis=1)[:, ::-1]
            second = top[:, 1] if top.shape[1] > 1 else 0
            scores.append(top[:, 0] / np.maximum(top[:, 0] + second, 1e-9))
            names += [self.languages[b] for b in best]
        for i, text in self._doubtful(column):
            if not any(c.isalpha() for c in text or ""):
                names[i] = UNDETERMINED
        score = np.concatenate(scores) if scores else np.zeros(0)
        return names, np.where(np.array(names, object) == UNDETERMINED, 0.0, np.clip(score, 0, 1))

    @staticmethod
    def _doubtful(column: pa.Array) -> Iterator[tuple[int, str | None]]:
        """Texts without an ASCII letter, to be searched for letters one by one."""
        plain = pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False)
        for i in np.flatnonzero(~plain.to_numpy(zero_copy_only=False)).tolist():
            yield i, column[i].as_py()


def train(docs: DataFrame) -> LanguageModel:
    """Fit the filters to all texts of ``docs`` (text, lang); null texts and languages are left out.

    At most 64 languages fit the table's words.
    """
    known = docs.where("text is not null and lang is not null")
    sizes = [(r.lang, r.n) for r in known.groupBy("lang").agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(65).collect()]
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1))
    if len(sizes) > 64:
        raise ValueError("more than 64 languages")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                for _, _, raw, _ in common.string_slices(_padded(batch.column(0).filter(pa.array(langs == lang))), SLICE_BYTES):
                    grams = np.sort(_grams(raw))
                    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * len(first), "gram": grams[first].astype(np.int64),
                        "n": np.diff(np.append(first, len(grams)))})

    counts = (known.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
              .where(f"gram <> {0x20202020}").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .selectExpr("*", "row_number() over (partition by lang order by n desc, gram) as place")
              .where(f"place <= {LANGUAGE_GRAMS}").select("lang", "gram").toPandas())
    names = [lang for lang, _ in sizes]
    table = np.zeros(1 << TABLE_BITS, np.uint64)
    for bit, lang in enumerate(names):
        for slots in _slots(counts.gram[counts.lang == lang].to_numpy().astype(np.uint32)):
            table[np.unique(slots)] |= np.uint64(1 << bit)
    filled = np.array([np.mean(table >> np.uint64(l) & np.uint64(1)) for l in range(len(names))])
    return LanguageModel(names, table, filled ** 2)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the column ``text`` alone.

    Null texts and texts without a letter are ``und`` with score 0.  The
    score is the best language's share of the n-grams won by the best two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)       # 2 MB, whatever the corpus
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=schema.names)

    return docs.mapInArrow(run, schema)


def fold(column: str, folds: int) -> Column:
    """Fixed assignment of rows to folds, by the CRC-32 of the id's text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = common.read_table(spark, source_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
