"""Sums of doubles against exact arithmetic, in any order, and after taking amounts away."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tidemark.functions.exact import add_parts, amount_parts, exact_sum, parts_total, sum_parts


def test_sums_are_exact_and_independent_of_order(spark):
    rng = random.Random(5)
    groups = {
        "cents": [rng.randrange(-900, 9000) / 100 * rng.choice([0.25, 1.5, 7.1]) for _ in range(3000)],
        "cancelling": [1e17, 0.1, -1e17, 0.2, 3e-9, -0.1],
        "mixed": [rng.uniform(-1, 1) * 10 ** rng.randrange(-12, 15) for _ in range(2000)],
        "negative": [-0.1] * 7,
        "nulls": [None, None],
        "some": [None, 1.005],
        "huge": [1e300, 1.0],
        "endless": [math.inf, 1.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    found = set()
    for parts in (1, 7):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
        found.add(tuple(sorted((r.g, r.s) for r in df.groupBy("g").agg(exact_sum(F.col("v")).alias("s")).collect())))
    assert len(found) == 1
    for group, total in found.pop():
        values = [v for v in groups[group] if v is not None]
        if not values:
            assert total is None
        elif group == "endless":
            assert total == math.inf
        else:
            exact = float(sum(map(Fraction, values)))
            assert math.isclose(total, exact, rel_tol=1e-15, abs_tol=1e-18), group


def test_taking_away_leaves_the_sum_of_the_others(spark):
    rng = random.Random(6)
    values = [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 12) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    whole = df.agg(sum_parts(amount_parts(F.col("v"))).alias("a"))
    taken = df.where("i < 200").agg(sum_parts(amount_parts(F.col("v"), -1)).alias("b"))
    left = df.where("i >= 200").agg(exact_sum(F.col("v"))).first()[0]
    both = whole.join(taken)
    assert both.select(parts_total(add_parts([F.col("a"), F.col("b")]))).first()[0] == left
    none = df.agg(sum_parts(amount_parts(F.col("v"), -1)).alias("b"))
    assert whole.join(none).select(parts_total(add_parts([F.col("a"), F.col("b")]))).first()[0] is None
