import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import common, repeated_passages
from bazaar.llm.common import components
from bazaar.llm.embedding_dedup import link_vectors
from bazaar.llm.jaccard_join import BLOCK_SHINGLES, jaccard_classes
from bazaar.llm.line_dedup import MIN_CHARS, drop_repeated_lines, within_one_edit
from bazaar.llm.repeated_passages import MATCH, drop_repeats, repeats
from bazaar.llm.top_products import top_products
from tests.llm.texts import corpus

DOCS = "doc_id long, text string"


class Groups(dict):
    """Union-find whose roots are the smallest members."""

    def root(self, x):
        while self.setdefault(x, x) != x:
            x = self[x]
        return x

    def join(self, a, b):
        a, b = sorted((self.root(a), self.root(b)))
        self[b] = a


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(50)] + [(1000, 1000 + i) for i in range(40)] + [(7, 7)]
    links += [(rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(60)]
    groups = Groups()
    for a, b in links:
        groups.join(a, b)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: groups.root(x) for x in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words,similarity,parts", [(3, 90, 3), (5, 80, 2), (2, 60, 2)])
def test_jaccard_classes_equal_brute_force(spark, words, similarity, parts):
    rows = corpus()
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    groups = Groups()
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= similarity * len(sets[a] | sets[b]):
                groups.join(a, b)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS + ", sig int, cluster int")
    for block in (BLOCK_SHINGLES, 50):                   # whole clusters, and clusters that are divided and dealt
        got = jaccard_classes(docs, words, similarity, parts, block).collect()
        assert len(got) == len(rows)
        for r in got:
            if r.doc_id is not None:
                assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), groups.root(r.doc_id))
    assert jaccard_classes(spark.createDataFrame([], DOCS), words, similarity, parts).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_within_one_edit_equals_edit_distance(spark):
    rng = random.Random(2)
    pairs = [("".join(rng.choices("abé", k=rng.randint(0, 6))), "".join(rng.choices("abé", k=rng.randint(0, 6))))
             for _ in range(400)]
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_one_edit("a", "b").alias("near"))
    assert all(r.near == (edits(r.a, r.b) <= 1) for r in got.collect())


def line_rows() -> list[tuple]:
    rows = corpus()
    line = "a template line with number {} in the middle of it"
    rows += [(400 + i, line.format(i)) for i in range(90)]                     # more lines than one key may pair
    rows += [(600, line.format(7) + "\nshort\nshort\n" + line.format("x")), (601, line.format("") + "\nshort")]
    return rows


def test_line_dedup_equals_brute_force(spark):
    rows = line_rows()
    places = {}
    for i, text in rows:
        for p, line in enumerate((text or "").split("\n")):
            if i is not None and (len(line) >= MIN_CHARS or line.strip()):
                places.setdefault(line, set()).add((i, p))
    lines, groups, first = sorted(places, key=len), Groups(), {}
    for n, a in enumerate(lines):
        for b in lines[n:]:
            if len(b) - len(a) > 1:
                break
            if a != b and len(a) >= MIN_CHARS and edits(a, b) <= 1:
                groups.join(a, b)
    for line in lines:
        root = groups.root(line)
        first[root] = min(first.get(root, (1 << 60, 0)), min(places[line]))
    gone = {place for line in lines for place in places[line] if place != first[groups.root(line)]}
    docs = spark.createDataFrame([(*r, "kept") for r in rows], DOCS + ", line_key string")
    got = drop_repeated_lines(docs).collect()
    assert len(got) == len(rows) and {r.line_key for r in got} == {"kept"}
    texts = {(i, t) for i, t in rows}
    want = {(i, None if t is None else "\n".join(x for p, x in enumerate(t.split("\n")) if (i, p) not in gone))
            for i, t in texts}
    assert {(r.doc_id, r.text) for r in got} == want
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_short_lines_go_and_blank_ones_stay(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nRead on"), (2, "Read more\n\nRead in"), (3, "Read more\n \t\n")], DOCS)
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: ("Read more\n\nRead on", 0), 2: ("\nRead in", 1), 3: (" \t\n", 1)}


def test_repeated_passages_equal_brute_force(spark):
    rows = [r for r in corpus() if r != corpus()[7]]
    rows += [(500, "x" * 300), (501, "x" * 120 + "y"), (502, "é" * 60)]
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for s in range(len(raw) - MATCH + 1):
            if i is not None:
                first[raw[s:s + MATCH]] = min(i, first.get(raw[s:s + MATCH], i))
    got = {r.doc_id: r for r in drop_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        raw, gone = (text or "").encode(), set()
        for s in range(len(raw) - MATCH + 1):
            if i is not None and first[raw[s:s + MATCH]] < i:
                gone.update(range(s, s + MATCH))
        kept = bytes(b for p, b in enumerate(raw) if p not in gone)
        runs = sum(p - 1 not in gone for p in gone)
        r = got[i]
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == (kept, len(raw), len(gone), runs)
    assert drop_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_whole_copies_reach_no_shard(spark, monkeypatch):
    text = " ".join(str(i * i) for i in range(400))
    rows = [(i, text) for i in range(1, 40)] + [(50, "new " + text)]
    seen = spark.sparkContext.accumulator(0)

    def counted(table):
        seen.add(len(set(table.column("doc").to_pylist())))
        return shard(table)

    shard = repeated_passages._shard
    monkeypatch.setattr(repeated_passages, "_shard", counted)
    monkeypatch.setattr(repeated_passages, "SHARD_REGIONS", 1 << 40)
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in drop_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (0, 0), **{i: (len(text), 1) for i in range(2, 40)}, 50: (len(text), 1)}
    assert 2 <= seen.value < 20                         # few copies pass the bitmap of first texts


def test_storing_a_step_frees_its_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {str(p) for d in manager.localDirs() for p in Path(d.getPath()).rglob("shuffle_*.data")}
    before = files()
    rows = common.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert files() <= before and rows.count() == 7


def test_several_arrays_find_what_one_finds(monkeypatch):
    rng = random.Random(5)
    pieces = ["".join(rng.choices("ab", k=60)) for _ in range(6)]
    regions = [(rng.choice(pieces) + rng.choice(pieces)).encode() for _ in range(40)]
    docs = np.array([rng.randint(1, 30) for _ in regions])
    whole = sorted(repeats(regions, docs))
    monkeypatch.setattr("bazaar.llm.repeated_passages.ARRAY_BYTES", 1 << 11)
    assert whole and sorted(repeats(regions, docs)) == whole


def vectors(seed: int = 4) -> list[tuple]:
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(60, 16))
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(base)]
    rows += [(100 + i, i % 2, (3 * base[i] + rng.normal(size=16) * 0.2).tolist()) for i in range(30)]
    rows += [(200 + i, 0, base[0].tolist()) for i in range(5)] + [(210, 1, base[0].tolist())]
    rows += [(300, 0, None), (301, 0, [0.0] * 16), (302, 0, [float("nan")] * 16), (303, None, base[0].tolist()),
             (304, 0, [None] + [1.0] * 15), (305, 0, [float("inf")] + [1.0] * 15), (306, 0, [1.0, 2.0]), (307, 0, [])]
    return rows


def usable(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_vector_links_equal_brute_force(spark):
    rows, groups, links = vectors(), Groups(), {}
    for a, x, v in rows:
        for b, y, w in rows:
            if a != b and x == y is not None and usable(v) and usable(w) and len(v) == len(w) and any(v) and any(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                    links[a] = links.get(a, 0) + 1
                    groups.join(a, b)
    schema = "vec_id long, label int, embedding array<float>"
    got = link_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == \
        sorted((i, links.get(i, 0), groups.root(i)) for i, _, _ in rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("noise", [0.1, 0.3])
def test_all_links_of_a_large_group_of_near_copies(spark, noise):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(3000, 64))
    rows[:1000] = rows[0] + noise * rng.normal(size=(1000, 64))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    df = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(rows)], "vec_id long, label int, embedding array<double>")
    assert {r.vec_id: r.n_links for r in link_vectors(df).collect()} == dict(enumerate(links.tolist()))


def test_top_products_equal_brute_force(spark):
    rows = vectors()
    schema = "vec_id long, label int, embedding array<double>"
    df = spark.createDataFrame(rows, schema)
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, _, v in rows if usable(v)}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(map(int.__mul__, whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    got = top_products(df, df.where("vec_id % 10 = 0"), k=7).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_products(df.limit(0), df.limit(0)).count() == 0


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of an executed plan wrote."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    below = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_only_candidate_lines_are_shuffled_with_their_text(spark, monkeypatch):
    texts, store = [], common.stored
    monkeypatch.setattr(common, "stored", lambda df, name: (name == "line_texts" and texts.append(df)) or store(df, name))
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefghij ", k=40)) for _ in range(5_000)]
    docs = spark.createDataFrame(list(enumerate([*lines, *(line + "x" for line in lines[:20])])), DOCS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert drop_repeated_lines(docs).where("n_lines_removed = 1").count() == 20
        assert texts[0].count() == 40
        texts[0].collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert 0 < shuffled_rows(texts[0]._jdf.queryExecution().executedPlan()) < 2_000


def test_likely_among_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(-50_000, 50_000).withColumnRenamed("id", "doc_id")
    wanted = rows.where("doc_id % 10 = 0")
    kept = common.likely_among(rows, wanted)
    assert wanted.join(kept, "doc_id", "left_anti").isEmpty()
    assert kept.count() < 20_000
    assert common.likely_among(rows, wanted.limit(0)).isEmpty()
