import hashlib
import itertools
import os
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F
from bazaar.llm import bpe, language_id, mixing, toxicity
from bazaar.llm.html_text import extract_text, main_text
from tests.llm.texts import corpus, sentence

ODD_TEXTS = [None, "", "  ", "Hello world's ΣΑΣ ΟΔΟΣ a²½ x<|endoftext|>y", "İstanbul ǅ ﬁ ß", "12 don't I'LL __--", "日本語 👩‍👩‍👧",
             "a\x1cb\x85c\xa0d", "Ⅷ ٣", "\x00 tab\tnl\n", "<|end", "word " * 5000]


def test_bpe_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    real = tokenizers.Tokenizer.from_file(path)
    rows = list(enumerate([*ODD_TEXTS, *(t for _, t in corpus())]))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, decoded_from string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for i, text in rows:
        ids = real.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == real.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_long_words_merge_alike_and_fast(monkeypatch):
    with open(bpe.default_tokenizer(), encoding="utf-8") as f:
        tokenizer = bpe.Tokenizer(f.read())
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "a", "etaoinshr", "é語a") for n in (1, 2, 7, 60, 400)]
    want = [tokenizer.merge(w) for w in words]
    monkeypatch.setattr(bpe, "LONG_WORD", 1)
    assert [tokenizer.merge(w) for w in words] == want
    begun = time.monotonic()
    tokenizer.merge("".join(rng.choices("etaoinshr", k=300_000)))
    assert time.monotonic() - begun < 20


def test_lexicon_returns_its_entries_and_nothing_else():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(1, 6))).encode() for _ in range(300)})
    lexicon = bpe.Lexicon.compile((w, [i, i + 1]) for i, w in enumerate(words))
    assert lexicon.places(words).tolist() == list(range(len(words)))
    others = [w + b"z" for w in words] + [b"zz"]
    assert set(lexicon.places(others).tolist()) == {-1}
    assert len(lexicon.final) < sum(map(len, words)) / 2            # suffixes are shared


def test_encoding_cuts_few_texts_into_words_at_once():
    with open(bpe.default_tokenizer(), encoding="utf-8") as f:
        encoder = bpe.Encoder(bpe.Tokenizer(f.read()), bpe.Lexicon.compile([]))
    rng = random.Random(5)
    column = pa.array([" ".join(rng.choices(["river", "stone", "cloud"], k=1000)) for _ in range(400)])
    tracemalloc.start()
    n_ids = sum(len(ids) for part in bpe._slices(column) for ids in encoder.encode(part)) // 4
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_ids >= 400_000
    assert peak < 8 << 20


def test_every_text_teaches_its_language(spark):
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghijklmnop", repeat=3), 4000)]
    tables = [language_id.train(spark.createDataFrame([(i + shift, w, "aa") for i, w in enumerate(words)],
                                                      "doc_id long, text string, lang string")).table for shift in (0, 9000)]
    assert np.array_equal(*tables)


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ber"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
    rows = [(i, text(l), l) for i in range(60) for l in syllables]
    model = language_id.train(spark.createDataFrame(rows + [(None, None, None), (5, None, "aa")], "doc_id long, text string, lang string"))
    asked = [(text("aa"), "aa"), (text("bb"), "bb"), (None, "und"), ("", "und"), ("12 !?", "und"), ("１２", "und")]
    got = language_id.identify(spark.createDataFrame([(*a, 0) for a in asked], "text string, want string, gram int"), model).collect()
    assert [r.lang_pred for r in got] == [r.want for r in got]
    assert all(0 <= r.score <= 1 for r in got)


def test_held_out_accuracy(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, source).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxic_passages_and_scores(spark):
    # Best passages by trying every pair of ends.
    rng = random.Random(3)
    for _ in range(100):
        places = sorted(rng.sample(range(60), 8))
        scores = [rng.choice([1.0, 2.0, 3.0]) for _ in places]
        best = max(sum(scores[a:b + 1]) - 0.3 * (places[b] - places[a] - b + a) for a in range(8) for b in range(a, 8))
        assert max(s for _, _, s in toxicity.passages(places, scores, 0.3)) == pytest.approx(best)
    # Invented insults mark the toxic texts.
    rows = [(i, sentence(rng, 40) + (" blarg zonk " * 2 if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    asked = spark.createDataFrame([(sentence(rng, 30) + " blarg zonk", 1), (sentence(rng, 30), 0), (None, 0), ("", 0)], "text string, want int")
    assert all((r.score >= 0.5) == bool(r.want) for r in toxicity.rate_texts(asked, model).collect())


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>'
            '<div class="cookie-notice">We use cookies.</div><div class="post"><h1>A  title</h1><p>Long text, with&nbsp;commas.'
            '<p><b>More &lt;b&gt;.<br>Yes.</b></p><script>var t="</p>";</script><form><p>Mail?</p></form></div>'
            '<div class="comments"><p>First! Great, post.</p></div><footer>&copy; x</footer>')
    assert main_text(page) == "A title\n\nLong text, with commas.\n\nMore <b>. Yes."
    assert main_text("<p>Some text.<span class=share>Share</span></p>") == "Some text."
    assert main_text("plain") == "plain" and main_text("<p>a<p>b") == "a\n\nb"
    pages = spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", None), (4, "<nav>x</nav>", "u")], "page_id long, html string, url string")
    assert {r.page_id: bool(r.text) for r in extract_text(pages).collect()} == {1: True, 2: False, 3: False, 4: False}


LONG = "<p>A long paragraph of the article, with commas, and more than one sentence. Here is the second one.</p>" * 5


@pytest.mark.parametrize("page,parts", [
    (f"<article><h1>Title</h1><p>Lead.</p><div class=body>{LONG}</div></article>", ["Title", "Lead."]),
    (f"<div class=post><h1>Title</h1><p>Lead.</p><div class=body>{LONG}</div></div>", ["Title", "Lead."]),
    (f"<article><section>{LONG}</section><section><p>Short end.</p></section></article>", ["Short end."]),
    (f"<div><section>{LONG}</section><section><p>Short end.</p></section></div>", ["Short end."]),
    (f"<main><article>{LONG}</article><article><p>Second one.</p></article></main>", ["Second one."]),
])
def test_main_text_keeps_the_whole_article(page, parts):
    texts = main_text(f"<body><div>Site</div>{page}<div>Imprint</div></body>").split("\n\n")
    assert set(parts) < set(texts) and len(texts) == 5 * page.count(LONG) + len(parts)


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div id='page' class='no-comments'", "form action=x"])
def test_main_text_keeps_wrappers_that_mention_side_parts(wrapper):
    side = "<div class=sidebar><p>Other news, in short.</p></div><div class=comments><p>First! Great, post.</p></div>"
    page = f"<body><div class=banner>Buy now.</div><{wrapper}><h1>Title</h1>{LONG}{side}</{wrapper.split()[0]}></body>"
    texts = main_text(page).split("\n\n")
    assert texts[0] == "Title" and len(texts) == 6 and len(set(texts)) == 2


def test_main_text_keeps_named_parts_of_the_article():
    text = "The <span class='share-price'>price of 5 euro</span> rose, and <em class='search-hit'>oil</em> fell."
    page = (f"<body><article><h1>Prices</h1><p>{text}</p><div class='side-by-side'>Two pictures, one story.</div>"
            "<ul><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ul>"
            "<section id='respond'><p>Nice text, thank you!</p></section></article></body>")
    assert main_text(page).split("\n\n") == ["Prices", "The price of 5 euro rose, and oil fell.",
                                             "Two pictures, one story.", "First source", "Second source"]


@pytest.mark.parametrize("start, end", [("<div>", ""), ("<div class=menu>x, y.", "</div>"), ("<article><div>a, b.", "</div></article>")])
def test_deeply_nested_pages_take_seconds(start, end):
    begun = time.monotonic()
    assert len(main_text(start * 100_000 + "<p>The end, at last.</p>" + end * 100_000)) >= 16
    assert time.monotonic() - begun < 30


def test_main_text_leaves_out_comments_longer_than_the_article():
    page = f"<article><h1>Title</h1><p>A short article, complete.</p></article><div class=comments>{LONG}</div>"
    assert main_text(page) == "Title\n\nA short article, complete."


def test_budgets_flow_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "en", "x", 100), ("a", "en", "y", 1000), ("a", "de", "z", 50), ("b", "en", "q", 10)],
                                   "domain string, lang string, source string, tokens long")
    plan = mixing.leaf_budgets(leaves, ["domain", "lang", "source"], {}, 400, 2)
    assert {r.source: round(r.budget, 6) for r in plan.collect()} == {"q": 20, "z": 100, "x": 140, "y": 140}


def test_mixture_meets_its_weights(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(5, 50)), "en" if i % 3 else "de", "src0" if i % 4 else "other") for i in range(3000)]
    rows += [(None, None, None, None), (5000, "", "en", "src0")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, lang string, source string, budget string")
    drawn = mixing.mix_sources(docs, budget_share=0.5)
    shares = {(r.source, r.lang): r.n for r in drawn.groupBy("source", "lang").agg(F.sum("n_tokens").alias("n")).collect()}
    total = sum(shares.values())
    words = sum(len((r[1] or "").split()) for r in rows)
    assert total == pytest.approx(words / 2, rel=0.02)
    assert shares["src0", "en"] / total == pytest.approx(0.4, abs=0.02)       # en 0.6 to de 0.15 within half the budget
    assert shares["other", "de"] / total == pytest.approx(0.1, abs=0.02)
    assert drawn.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert sorted(map(repr, drawn.collect())) == sorted(map(repr, mixing.mix_sources(docs, budget_share=0.5).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_lexicon_counts_the_words_of_all_texts(spark):
    # Made-up texts: each holds a word of its own twice.
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    texts = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", word, word).alias("text"))
    with open(bpe.default_tokenizer(), encoding="utf-8") as f:
        name = bpe.build_lexicon(texts, f.read())
    words = [r.text.split()[0].encode() for r in texts.collect()]
    assert (bpe.Lexicon.mapped(SparkFiles.get(name)).places(words) >= 0).all()
