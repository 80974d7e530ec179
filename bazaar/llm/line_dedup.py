"""Near-duplicate line removal with a segment-partition edit join, in SQL functions only.

Lines of at least ``MIN_CHARS`` characters that are equal, or one edit
(a character inserted, deleted or replaced) apart, form classes; classes join
over shared lines.  Only a class's first line in (doc_id, position) order
stays.  One edit changes too much of a shorter line to call it a copy, so these
form classes of equal lines only.  Blank short lines part paragraphs and stay.

Candidate search: with one edit allowed, a line is cut into two segments, and
the line or its counterpart keeps one of them unchanged.  Every line is indexed
under its own two segments and probes the index of lines one character shorter
with the substrings that the edit could leave aligned, so similar lines meet
under one key.  Pairs under a key are verified with a banded bit-parallel edit
automaton.  A key shared by more than ``HOT_LINES`` distinct lines (a template
with changing fields) is not paired out: the piece that the key leaves open is
cut again, and the lines meet under keys over all but one of the shorter pieces,
until few share a key or a single character is open, where every meeting is a
link already.

Only hashes, ids and positions travel through the first shuffles; texts are
fetched for candidate pairs alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import common

MIN_CHARS = 20                # length from which lines one edit apart are copies
HOT_LINES = 16
CUTS = 8


def within_one_edit(a: str, b: str) -> Column:
    """Whether the texts in columns ``a`` and ``b`` are at most one edit apart.

    Bit ``o + 1`` of ``r0`` (no edit so far) and ``r1`` (at most one) says that
    the first ``j + o`` characters of ``a`` can match the first ``j`` of ``b``,
    for the band ``o`` = -1, 0, 1; each character of ``b`` updates both words.
    """
    match = " | ".join(f"if(get(t.x, j + {o} - 1) <=> get(t.y, j - 1), {1 << (o + 1)}, 0)" for o in (-1, 0, 1))
    return F.expr(f"""
      abs(char_length({a}) - char_length({b})) <= 1 and
      transform(array(struct(split({a}, '') as x, split({b}, '') as y)), t ->
        aggregate(
          if(char_length({b}) = 0, array(), sequence(1, char_length({b}))),
          struct(2 as r0, 6 as r1),
          (s, j) -> transform(array({match}), m -> struct(
              s.r0 & m as r0,
              (s.r1 & m) | s.r0 | shiftright(s.r0, 1) | (shiftleft(s.r0 & m, 1) & 7) as r1))[0],
          s -> (shiftright(s.r1, char_length({a}) - char_length({b}) + 1) & 1) = 1))[0]""")


def _lines(docs: DataFrame) -> DataFrame:
    return (docs.where("doc_id is not null and text is not null")
            .select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .where((F.char_length("line") >= MIN_CHARS) | F.col("line").rlike(r"\S"))
            .withColumn("line_key", F.xxhash64("line")))


def _segment_keys() -> list[Column]:
    """Index keys of a line's two segments, and its probes of lines one character shorter."""
    n = "char_length(line)"
    return [F.expr(x) for x in (
        f"xxhash64({n}, 0, left(line, {n} div 2))",
        f"xxhash64({n}, 1, substr(line, {n} div 2 + 1))",
        f"xxhash64({n} - 1, 0, left(line, ({n} - 1) div 2))",
        f"xxhash64({n} - 1, 1, substr(line, ({n} - 1) div 2 + 2))")]


def _met(keyed: DataFrame, name: str) -> DataFrame:
    """Rows whose key ``k`` a line of the key's length shares with another line.

    Adds ``lines``, the number of rows under the key, and ``least``, the
    smallest line that has the key's length.
    """
    groups = keyed.groupBy("k").agg(F.count("*").alias("lines"), F.min(F.expr("if(own, line_key, null)")).alias("least")) \
        .where("lines > 1 and least is not null")
    return common.stored(keyed.join(groups, "k"), name)


def _pairs(met: DataFrame) -> DataFrame:
    """Candidate pairs of the keys with few lines, and the piece ``s`` to ``e`` that may differ."""
    few = met.where(f"lines <= {HOT_LINES}")
    return (few.where("own").select("k", F.col("line_key").alias("a"), "s", "e")
            .join(few.select("k", F.col("line_key").alias("b"), "own"), "k")
            .where("a < b or (a > b and not own)").select("a", "b", "s", "e"))


def _narrowed(hot: DataFrame, texts: DataFrame) -> DataFrame:
    """Lines under keys over all but a shorter piece: each piece that may differ is cut into ``CUTS``."""
    return (hot.join(texts, "line_key")
            .withColumn("cuts", F.expr(f"least({CUTS}, e - s)"))
            .withColumn("i", F.explode(F.expr("sequence(0, cuts - 1)")))
            .selectExpr("line_key", "line", "own", "s + (e - s) * i div cuts as s", "s + (e - s) * (i + 1) div cuts as e")
            .selectExpr("line_key", "own", "cast(s as int) s", "cast(e as int) e",
                        "xxhash64(char_length(line) - if(own, 0, 1), s, e, left(line, cast(s as int)), "
                        "substr(line, cast(e as int) + if(own, 1, 2))) as k"))


def _settled_links(single: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` of lines that agree in all but one character, without forming pairs.

    Lines of one length are one replacement apart.  A longer line is linked
    with the line that it becomes when one of its two spare characters goes.
    """
    replaced = single.where("own and line_key <> least").select(F.col("line_key").alias("a"), F.col("least").alias("b"))
    whole = single.where("own").select(F.col("line_key").alias("b")).distinct()
    shorter = (single.where("not own").join(texts, "line_key")
               .select(F.col("line_key").alias("a"), F.explode(F.expr(
                   "array(xxhash64(concat(left(line, s), substr(line, s + 2))), "
                   "xxhash64(concat(left(line, s + 1), substr(line, s + 3))))")).alias("b")))
    return replaced.union(shorter.join(whole, "b", "left_semi").select("a", "b")).distinct()


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line_key`` and ``line`` of the wanted lines; few of the other lines are shuffled."""
    lines = common.likely_among(_lines(docs).select("line_key", "line"), wanted, "line_key")
    return lines.join(wanted, "line_key").groupBy("line_key").agg(F.min("line").alias("line"))


def line_classes(docs: DataFrame) -> DataFrame:
    """``line_key`` and the first occurrence ``doc_id``, ``pos`` of the class of every repeated line."""
    keys = _segment_keys()
    distinct = common.stored(
        _lines(docs).select("line_key", F.struct("doc_id", "pos").alias("at"), F.char_length("line").alias("size"),
                            *[k.alias(f"k{i}") for i, k in enumerate(keys)])
        .groupBy("line_key").agg(F.min("at").alias("at"), F.count("*").alias("n"), F.min("size").alias("size"),
                                 *[F.min(f"k{i}").alias(f"k{i}") for i in range(len(keys))]), "lines")
    met = _met(distinct.where(f"size >= {MIN_CHARS}").select("line_key", F.explode(F.expr("""array(
        struct(k0 as k, true as own, size div 2 as s, size as e), struct(k1 as k, true as own, 0L as s, size div 2 as e),
        struct(k2 as k, false as own, (size - 1) div 2 as s, size - 1 as e),
        struct(k3 as k, false as own, 0L as s, (size - 1) div 2 as e))""")).alias("v"))
        .selectExpr("line_key", "v.own", "cast(v.s as int) s", "cast(v.e as int) e", "v.k"), "line_candidates")
    texts = common.stored(_line_texts(docs, met.select("line_key").distinct()), "line_texts")

    pairs, links = _pairs(met), []
    hot = met.where(f"lines > {HOT_LINES}")
    while not hot.isEmpty():
        met = _met(_narrowed(hot.select("line_key", "own", "s", "e"), texts), "line_candidates")
        pairs = pairs.union(_pairs(met))
        links.append(_settled_links(met.where(f"lines > {HOT_LINES} and e - s = 1"), texts))
        hot = met.where(f"lines > {HOT_LINES} and e - s > 1")
    pairs = common.stored(pairs.groupBy("a", "b").agg(F.min_by(F.struct("s", "e"), F.expr("e - s")).alias("piece")), "line_pairs")
    near = (pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
            .selectExpr("a", "b", "x", "y", "piece.s", "piece.e", "piece.e + char_length(y) - char_length(x) as f")
            .where("left(x, s) = left(y, s) and substr(x, e + 1) = substr(y, f + 1)")
            .selectExpr("a", "b", "substr(x, s + 1, e - s) as x", "substr(y, s + 1, f - s) as y")
            .where(within_one_edit("x", "y")).select("a", "b"))
    links = reduce(DataFrame.union, links, near)
    classes = common.components(links)

    named = distinct.join(classes, F.col("line_key") == F.col("node"), "left") \
        .select("line_key", "at", "n", F.coalesce("component", "line_key").alias("class"))
    first = named.groupBy("class").agg(F.min("at").alias("first"), F.sum("n").alias("copies")).where("copies > 1")
    return named.join(first, "class").select("line_key", "first.doc_id", "first.pos")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines_removed``.

    All rows and other columns stay; a text whose every line is a copy becomes
    empty.  Null texts stay null, rows without a doc_id keep their text, and
    rows that repeat a doc_id are treated as the same document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    classes = line_classes(rows).toDF("line_key", "first_doc", "first_pos")
    repeated = (_lines(rows).select("doc_id", "pos", "line_key").join(classes, "line_key")
                .where("doc_id <> first_doc or pos <> first_pos")
                .groupBy("doc_id").agg(F.collect_set("pos").alias("_repeated"))
                .withColumnRenamed("doc_id", "_repeated_in"))
    gone = F.coalesce("_repeated", F.expr("array()"))
    kept = F.expr("array_join(filter(split(text, '\n'), (x, i) -> not array_contains(_repeated, i)), '\n')")
    return (docs.join(repeated, F.col("doc_id") == F.col("_repeated_in"), "left")
            .withColumn("text", F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(kept))
            .withColumn("n_lines_removed", F.size(gone))
            .drop("_repeated", "_repeated_in"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the lines removed that repeat an earlier line of the corpus."""
    docs = common.read_table(spark, source_dir, "documents")
    return drop_repeated_lines(docs).select("doc_id", "text", "n_lines_removed")
