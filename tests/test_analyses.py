"""Pairs within baskets of every size against a direct count."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from bazaar.plans import analyses


def test_pairs_of_small_and_huge_baskets(spark):
    sizes = {"alone": 1, "pair": 2, "some": 7, "large": 23, "huge": 60}
    rows = [(order, f"p{(i * 7) % 61:02d}") for order, n in sizes.items() for i in range(n)]
    baskets = spark.createDataFrame(rows, "order_id string, product_id string")
    want = Counter(pair for order in sizes for pair in combinations(sorted(p for o, p in rows if o == order), 2))
    for block in (5, 200):
        got = {(r[0], r[1]): r[2] for r in analyses.basket_pairs(baskets, block).collect()}
        assert got == want
    assert analyses.bought_together(baskets.limit(0)).count() == 0


def test_distance_along_the_equator(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (10.0, 20.0, 10.0, 20.0), (1.0, 1.0, None, None)], "a double, b double, c double, d double")
    km = [r[0] for r in rows.select(F.round(analyses.great_circle_km("a", "b", "c", "d"), 3)).collect()]
    assert km == [20015.087, 0.0, None]
