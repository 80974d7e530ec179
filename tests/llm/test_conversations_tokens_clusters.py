"""Conversation repair, token files and centroid clustering against direct computations on invented rows."""

import hashlib
import heapq
import random

import numpy as np
import pytest

from bazaar.llm import centroids, token_files
from bazaar.llm.conversation_repair import cheapest_edits, repair
from bazaar.session import run_folder
from tests.llm.texts import corpus

MESSAGES = "conv_id long, turn long, role string, text string, cost string, kind int"     # the last two clash or are extra
AFTER = {0: 2, 1: 2, 2: 3, 3: 2}
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def least_edits(initials, faults):
    """The same edits by one plain search over (cost, audit)."""
    heap, done = [(0, "", 0, 0)], {}
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done[i, state] = cost, audit
        if i < len(initials):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))
            if faults[i] not in "bd":
                late = faults[i] == "t"
                if (state, initials[i]) in KEPT:
                    heapq.heappush(heap, (cost + late, audit + "K", i + 1, KEPT[state, initials[i]]))
                heapq.heappush(heap, (cost + 2 + late, audit + "R", i + 1, AFTER[state]))
        heapq.heappush(heap, (cost + 2, audit + "I", i, AFTER[state]))
    return min(done[len(initials), 0], done[len(initials), 3])


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(5)
    for _ in range(3000):
        n = rng.randint(0, 9)
        initials, faults = "".join(rng.choices("uuuaaas x", k=n)), "".join(rng.choices("----tbd", k=n))
        assert cheapest_edits(initials, faults) == least_edits(initials, faults)
    assert cheapest_edits("ua" * 5000, "-" * 10000) == (0, "K" * 10000)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_repaired(spark):
    rows = [                                                   # made-up chat turns
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),          # sound
        (2, 0, "user", "One."), (2, 3, "user", "Two?"),                                               # gap, two users
        (3, 0, "user", " \n"), (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "cut off"),
        (4, None, None, None), (None, 1, "user", "Nobody asked."), (None, 2, "assistant", "True!"),
    ]
    messages = spark.createDataFrame([(*r, "x", 1) for r in rows], MESSAGES)
    got = {r[0]: tuple(r)[1:] for r in repair(messages, spark.createDataFrame([(1,), (9,)], "conv_id long")).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 0, 0, 0, 1, 2, "KR", sha("user:One.\nassistant:Two?")),
        3: (0, 1, 1, 1, 2, 7, "DKDK", sha("user:Same.\nassistant:cut off")),
        4: (0, 1, 0, 0, 0, 3, "D", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Nobody asked.\nassistant:True!")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert repair(messages.limit(0)).count() == 0


def test_one_conversation_with_most_messages(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Message {i}.", "", 0) for i in range(6000)] \
        + [(i, 0, "user", "Alone.", "", 0) for i in range(8, 15_000)]
    got = {r.conv_id: r for r in repair(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got[7].cost == 0 and got[7].repaired_sha256 == sha("\n".join(f"{r[2]}:{r[3]}" for r in rows[:6000]))
    assert len(got) == 14_993 and all(got[i].audit == "KI" for i in range(8, 15_000))


def test_segments_decode_whole_and_from_any_block():
    rng = np.random.default_rng(1)
    for n in (1, 64, 65, 1000, 200_000):
        ids = (rng.zipf(1.3, n) % 50_257).astype("<u4")
        segment = {**token_files.pack(ids), "n_tokens": n}
        assert (token_files.unpack(segment) == ids).all()
    size = -(-n // (len(segment["offsets"]) * token_files.LANES)) * token_files.LANES
    assert (token_files.unpack(segment, 2, 3) == ids[2 * size:3 * size]).all()
    assert len(segment["words"]) < 2 * n                       # bytes: less than half of the plain ids
    segment["checksums"][1] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.unpack(segment)


def test_token_files_hold_the_ids_of_the_tokenizers_library(spark, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(token_files, "SEGMENT", 1000)
    path = token_files.default_tokenizer()
    real = tokenizers.Tokenizer.from_file(path)
    odd = ["a\n<|endoftext|> b", " \n\n x", "é ½ ½", "日本 語", "don't 'LL", "x  y\r\nz ", "word " * 3000]
    rows = [*corpus(), *enumerate(odd, 900)]
    folder = run_folder(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int"), path, folder)
    got = [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_files.read_tokens(spark, folder).orderBy("start").collect()]
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = real.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want
    empty = run_folder(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (300, 8))
    vectors[40:60] = vectors[3]                                # ties and repeated vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 7, "x"), (903, [None] + [1.0] * 7, "x"),
           (904, [float("nan")] + [1.0] * 7, "x"), (905, [float("inf")] + [1.0] * 7, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    got = sorted((tuple(r) for r in centroids.cluster(frame, clusters=12, rounds=3, size=8).collect()), key=str)

    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    first = sorted(range(300), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]
    means = whole[first]
    for last in (False, False, False, True):
        distances = ((whole[:, None] - means) ** 2).sum(axis=2)
        number, distance = distances.argmin(axis=1), distances.min(axis=1)
        if not last:
            means = np.array([whole[number == k].sum(axis=0) // (number == k).sum() if (number == k).any() else m
                              for k, m in enumerate(means)])
    want = [(r[0], int(k), int(d), int(distance[number == k].sum()), int(distance.sum()), sha(",".join(map(str, means[k]))))
            for r, k, d in zip(rows, number, distance)]
    assert got == sorted(want, key=str)
    assert centroids.cluster(frame.limit(0), size=8).count() == 0
    with pytest.raises(Exception, match="exceeds"):
        centroids.cluster(spark.createDataFrame([(1, [1e9] * 8)], "vec_id long, embedding array<double>"), size=8).count()
