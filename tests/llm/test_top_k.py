"""Top partners against a full sort of all scores."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from medtrail.llm.top_k import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def brute_force(rows, k):
    codes = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if usable(v)}
    out = []
    for q in (i for i in codes if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], v)), i) for i, v in codes.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_full_sort(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-128, 128) / 128 for _ in range(7)], "x") for i in range(300)]
    rows += [(300 + i, rows[10][1], "x") for i in range(9)]  # ties
    rows += [(400, None, "x"), (410, [1.0, None] + [0.0] * 5, "x"), (420, [math.nan] * 7, "x"), (430, [math.inf] * 7, "x"),
             (440, [0.0] * 7, "x")]
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.5], "x"), (10, [0.5, 0.5], "x"), (3, [0.1, -0.5], "x")]
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_no_table_goes_whole_through_the_driver(spark, capsys):
    rows = [(i, [0.5, i / 100], "x") for i in range(100)]
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.count() == 50
    got.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
