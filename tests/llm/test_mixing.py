"""Raked totals against a plain loop over a matrix, and sampling by the fitted chances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from medtrail.llm.mixing import mix_sources, rake


def test_gains_match_a_plain_loop(spark):
    tokens = np.array([[900.0, 50, 50], [200, 300, 10]])
    goal_a, goal_b = np.array([0.5, 0.5]), np.array([0.6, 0.2, 0.2])
    want = tokens.copy()
    for _ in range(200):
        want *= (goal_a * tokens.sum() / want.sum(1))[:, None]
        want *= (goal_b * tokens.sum() / want.sum(0))[None, :]
    cells = spark.createDataFrame([(f"a{i}", f"b{j}", float(tokens[i, j])) for i in range(2) for j in range(3)], "a string, b string, tokens double")
    targets = {"a": spark.createDataFrame([(f"a{i}", float(x)) for i, x in enumerate(goal_a)], "a string, share double"),
               "b": spark.createDataFrame([(f"b{i}", float(x)) for i, x in enumerate(goal_b)], "b string, share double")}
    for r in rake(cells, targets, max_gain=100.0, tolerance=1e-6, max_rounds=25).collect():
        i, j = int(r.a[1]), int(r.b[1])
        assert abs(r.gain * tokens[i, j] / want[i, j] - 1) < 1e-3


def test_a_mix_that_meets_its_targets_stays_whole(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'a', 'b') AS source", "'a b c' AS text")
    targets = {"source": spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, share double")}
    assert mix_sources(docs, {"source": F.col("source")}, targets=targets).where("sampled").count() == 400


def test_sampled_tokens_follow_the_chances(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 4 = 0, NULL, 'big') AS source", "'a b c' AS text", "1 AS gain")
    out = mix_sources(docs, {"source": F.col("source")}).cache()
    assert out.count() == 4000 and set(out.columns) == {*docs.columns, "tokens", "chance", "sampled"}
    for r in out.groupBy("source").agg(F.avg("chance").alias("chance"), F.avg(F.col("sampled").cast("int")).alias("share")).collect():
        assert 0 < r.chance <= 1 and abs(r.share - r.chance) < 0.06
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(empty, {"source": F.col("source")}).count() == 0
