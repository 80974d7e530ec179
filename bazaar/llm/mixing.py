"""Mix text sources to target weights with a hierarchical token budget, in SQL functions only.

Sources form a tree (domain, language, source).  A token budget flows down it:
siblings share their parent's budget by weight, but none gets more than its
leaves can supply in ``max_epochs`` passes.  What one child cannot supply goes
to its siblings first, and only a subtree that is exhausted as a whole leaves a
shortage for its parent's siblings.

Each leaf spends its budget on whole epochs over its documents and, in the last
epoch, on the prefix of a seeded random order that reaches the rest; the
prefix ends with the document that meets the budget.  Cut points are found from
token sums over slices of the order, so no leaf, however large, is sorted or
summed in one task, and the documents themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm import common

UNKNOWN = "unknown"
SLICE_DOCUMENTS = 5_000

# Default mixture: half open crawl, half curated collections; languages by target share.
CRAWL_SOURCES = ("src0",)
WEIGHTS = {
    ("crawl",): 0.5, ("curated",): 0.5,
    **{(domain, lang): share for domain in ("crawl", "curated")
       for lang, share in (("en", 0.6), ("de", 0.15), ("fr", 0.15), ("es", 0.1))},
}


def source_domain(source: str = "source", crawl: Sequence[str] = CRAWL_SOURCES) -> Column:
    return F.when(F.col(source).isin(*crawl), "crawl").otherwise("curated")


def _order(seed: int, epoch: Column | str) -> Column:
    """A document's place in the leaf's random order of one epoch."""
    return F.xxhash64(F.lit(seed), F.col(epoch).cast("long") if isinstance(epoch, str) else epoch, F.col("doc_id"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float],
                 budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the token ``budget`` of each.

    ``weights`` maps a path of level values to its weight among its siblings
    (1 where not given; 0 or less excludes the subtree).  Per sibling group, the children
    that run dry are a prefix of the order by supply per weight; the others
    share the remainder at one common rate.
    """
    spark = leaves.sparkSession
    given = [(list(path), float(w)) for path, w in weights.items()]
    table = spark.createDataFrame(given or [(["-"], 1.0)], "path array<string>, weight double")
    tree = leaves.where("tokens > 0").withColumn("supply", F.col("tokens") * F.lit(float(max_epochs)))
    for depth in range(1, len(levels) + 1):
        at = table.where(F.size("path") == depth).select("path", F.col("weight").alias(f"w{depth}"))
        tree = (tree.withColumn("path", F.array(*levels[:depth])).join(F.broadcast(at), "path", "left")
                .drop("path").fillna(1.0, [f"w{depth}"]).where(f"w{depth} > 0"))
    shared = tree.select(*levels, "tokens", "supply", *[f"w{d}" for d in range(1, len(levels) + 1)],
                         F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        own, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = shared.groupBy(*own).agg(F.sum("supply").alias("s"), F.first(f"w{depth}").alias("w"),
                                         F.first("budget").alias("up"))
        order = Window.partitionBy(*parent, F.lit(depth)).orderBy(F.expr("s / w"), *own)
        dry = "used + s / w * rest <= up"
        group = Window.partitionBy(*parent, F.lit(depth))
        nodes = (nodes.withColumn("used", F.sum("s").over(order))
                 .withColumn("rest", F.sum("w").over(group) - F.sum("w").over(order))
                 .withColumn("dry", F.expr(dry))
                 .withColumn("left_tokens", F.col("up") - F.sum(F.expr("if(dry, s, 0d)")).over(group))
                 .withColumn("left_weight", F.sum(F.expr("if(dry, 0d, w)")).over(group))
                 .select(*own, F.expr("if(dry, s, w * left_tokens / nullif(left_weight, 0d))").alias("given")))
        shared = shared.join(nodes, own).withColumn("budget", F.col("given")).drop("given")
    return shared.select(*levels, "tokens", "budget")


def mix_sources(docs: DataFrame, domain: Column | None = None,
                weights: Mapping[tuple, float] = WEIGHTS, budget_share: float = 0.8,
                max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, lang, source, ...) drawn to the target mixture.

    A row appears once per epoch that uses it, numbered from 0 in the added
    column ``epoch``; ``n_tokens`` counts its white-space separated words.
    ``budget_share`` sets the budget as a share of all words.  A null source
    or language counts as ``unknown``.  Texts without words are not drawn.
    """
    levels = ["_domain", "_lang", "_source"]
    named = (docs.withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long"))
             .withColumn("_domain", F.coalesce(domain if domain is not None else source_domain(), F.lit(UNKNOWN)))
             .withColumn("_lang", F.coalesce("lang", F.lit(UNKNOWN)))
             .withColumn("_source", F.coalesce("source", F.lit(UNKNOWN))))
    counted = common.stored(named.select("doc_id", "n_tokens", *levels), "mix_tokens")
    leaves = common.stored(counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"),
                                                        F.count("*").alias("docs")), "mix_leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = common.stored(
        leaf_budgets(leaves, levels, weights, budget_share * total, max_epochs)
        .join(leaves.select(*levels, "docs"), levels)
        .withColumn("full", F.least(F.floor(F.expr("budget / tokens + 1e-9")), F.lit(max_epochs)).cast("long"))
        .withColumn("rest", F.col("budget") - F.col("full") * F.col("tokens"))
        .withColumn("bits", F.least(F.lit(40), F.ceil(F.log2(F.expr("1 + docs / %d" % SLICE_DOCUMENTS)))).cast("int"))
        .drop("docs"), "mix_plan")

    # Where the last epoch's prefix ends: first the slice of the order, then the row in it.
    ranked = (counted.where("n_tokens > 0").join(plan.where("rest >= 1"), levels)
              .withColumn("place", _order(seed, "full"))
              .withColumn("slice", F.expr("if(bits = 0, 0L, shiftright(place, 64 - bits))")))
    slices = (ranked.groupBy(*levels, "slice").agg(F.sum("n_tokens").alias("t"), F.first("rest").alias("rest"))
              .withColumn("before", F.sum("t").over(Window.partitionBy(*levels).orderBy("slice")) - F.col("t"))
              .where("before < rest and before + t >= rest").select(*levels, "slice", "before"))
    ends = (ranked.join(slices, [*levels, "slice"])
            .withColumn("done", F.col("before") - F.col("n_tokens")
                        + F.sum("n_tokens").over(Window.partitionBy(*levels).orderBy("place", "doc_id")
                                                 .rowsBetween(Window.unboundedPreceding, 0)))
            .where("done < rest").groupBy(*levels).agg(F.max("place").alias("last_place")))
    cuts = common.stored(plan.join(ends, levels, "left").select(*levels, "full", "last_place"), "mix_cuts")
    return (named.where("n_tokens > 0").join(cuts, levels)
            .withColumn("_times", F.col("full") + F.expr("if(last_place is null, 0, 1)")
                        * (_order(seed, "full") <= F.coalesce("last_place", F.lit(0))).cast("int"))
            .where("_times > 0")
            .withColumn("epoch", F.explode(F.expr("sequence(0, cast(_times as int) - 1)")))
            .drop("full", "last_place", "_times", *levels))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn to the default mixture: one row per document and epoch."""
    docs = common.read_table(spark, source_dir, "documents")
    return mix_sources(docs).select("doc_id", source_domain().alias("domain"), "lang", "source", "n_tokens", "epoch")
