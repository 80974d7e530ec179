"""Toxicity scores from maximum-scoring passages.

Training compares in how many toxic and clean texts each word occurs: its
log-odds ratio, with a Dirichlet prior in proportion to the word's overall
frequency, and that ratio's standard error.  Words that are significantly
toxic score their log-odds, all others a small penalty.  A linear scan finds
every maximal scoring passage of a text.  Extreme-value statistics then say how
many passages of such a score a clean text of the same length would show by
chance, and the share of toxic texts turns that into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import common
from bazaar.llm.language_id import fold

SAMPLE_LABELS = 20_000        # labelled texts the word scores are fitted to, chosen by id hash
PRIOR_SHARE = 0.1             # weight of the prior against the observed counts
MIN_Z = 3.0                   # standard errors by which a word must be toxic
GAP_PENALTY = 0.1             # cost of each other word inside a passage

_SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (letter runs, ASCII lower-cased) and each text's first word."""
    raw = common.LOWER[raw]
    starts, ends, first = common.word_spans(raw, offsets, _SEPARATORS)
    return common.span_hashes(raw, starts, ends).view(np.int64), first


def passages(places: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring passages ``(first, last, score)`` of a text, in one pass.

    ``places`` are the positions of the scoring words; every other word costs
    ``gap``.  Candidates are kept with the running totals before and after them
    and absorb earlier ones as long as that raises their score.
    """
    found: list[tuple[int, int, float, float]] = []      # first, last, total before, total after
    total, at = 0.0, 0
    for place, score in zip(places, scores):
        before = total - gap * (place - at)
        total, at = before + score, place + 1
        new = (place, place, before, total)
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                break
            new = (found[j][0], new[1], found[j][2], new[3])
            del found[j:]
        found.append(new)
    return [(a, b, after - before) for a, b, before, after in found]


@dataclass
class ToxicityModel:
    words: np.ndarray         # hashes of the toxic words, ascending
    scores: np.ndarray
    decay: float              # how fast chance passages get rarer with their score
    toxic_share: float

    def score(self, n_words: int, found: list[tuple[int, int, float]]) -> float:
        if not found:
            return self.toxic_share * 0.5
        above = [self.decay * s - math.log(max(n_words, 1)) for _, _, s in found]
        evidence = max(max(above), sum(a for a in above if a > 0))
        chance = -math.expm1(-math.exp(-min(evidence, 700.0)))
        return self.toxic_share / (self.toxic_share + (1 - self.toxic_share) * chance)

    def texts(self, column: pa.Array) -> Iterator[tuple[float, int]]:
        for _, _, raw, offsets in common.string_slices(column):
            hashes, first = _words(raw, offsets)
            at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
            hit = np.flatnonzero(self.words[at] == hashes) if len(self.words) else np.zeros(0, int)
            cut = np.searchsorted(hit, first)
            for i in range(len(offsets) - 1):
                own = hit[cut[i]:cut[i + 1]]
                found = passages((own - first[i]).tolist(), self.scores[at[own]].tolist(), GAP_PENALTY)
                yield self.score(int(first[i + 1] - first[i]), found), len(found)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit word scores to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic of 0 or 1).

    About ``SAMPLE_LABELS`` labelled texts are used.  An id labelled both ways
    counts as toxic; null labels, ids and texts are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null")
    share = SAMPLE_LABELS / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = common.stored(known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for row, _, raw, offsets in common.string_slices(batch.column(0)):
                hashes, first = _words(raw, offsets)
                sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
                label = np.repeat(toxic[row:row + len(sets)], [len(s) for s in sets])
                seen = pd.DataFrame({"word": np.concatenate(sets), "toxic": label.astype(np.int64), "n": 1})
                yield pa.RecordBatch.from_pandas(seen.groupby("word", as_index=False).sum(), preserve_index=False)

    counts = (docs.join(sample, "doc_id").where("text is not null").select("text", "toxic")
              .mapInArrow(count, "word long, toxic long, n long")
              .groupBy("word").agg(F.sum("toxic").alias("y1"), (F.sum("n") - F.sum("toxic")).alias("y0")))
    counts = common.stored(counts, "word_counts")
    totals = counts.agg(F.sum("y1"), F.sum("y0")).first()
    n1, n0 = (float(t or 0) for t in totals)
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if not n1 or not n0:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 1.0, float(rate))
    prior = PRIOR_SHARE * (n1 + n0)
    scored = (counts.withColumn("a", F.lit(PRIOR_SHARE) * (F.col("y1") + F.col("y0")))
              .withColumn("log_odds", F.expr(f"ln((y1 + a) / ({n1 + prior} - y1 - a)) - ln((y0 + a) / ({n0 + prior} - y0 - a))"))
              .withColumn("z", F.expr("log_odds / sqrt(1 / (y1 + a) + 1 / (y0 + a))"))
              .where((F.col("z") >= MIN_Z) & (F.col("log_odds") >= 1)).orderBy(F.desc("z"), "word").limit(50_000)
              .selectExpr("word", "log_odds", f"(y0 + a) / {n0 + prior} as rate").toPandas().sort_values("word"))
    scores, rates = scored.log_odds.to_numpy(), scored.rate.to_numpy()
    low, high = 0.0, 50.0                 # the positive root of E[exp(decay * word score)] = 1 on clean text
    for _ in range(60):
        mid = (low + high) / 2
        mean = (rates * np.exp(mid * scores)).sum() + (1 - rates.sum()) * math.exp(-mid * GAP_PENALTY)
        low, high = (mid, high) if mean < 1 else (low, mid)
    return ToxicityModel(scored.word.to_numpy(np.int64), scores, low, float(rate))


def rate_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier toxic) and ``n_passages``.

    Null and empty texts score like texts without a toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)       # at most 50,000 words
    schema = docs.select("*", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_passages")).schema
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rated = np.array(list(shared.value.texts(batch.column(at))), np.float64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rated[:, 0]), pa.array(rated[:, 1].astype(np.int64))], names=schema.names)

    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = common.read_table(spark, source_dir, "documents")
    labels = common.read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    model = train(docs.select("doc_id", "text"), labels.where(fold("doc_id", 5) != 0))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return (rate_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
