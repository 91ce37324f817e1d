"""SGD on several tasks: rounds go on from the last weights, and the quality of one sequential pass is kept."""

import os
import shutil

import numpy as np
import pytest

from medtrail.operators import linear
from medtrail.plans import learning as L

SAMPLES = "patient_id long, label double, features array<struct<feature_id: int, value: double>>"
ROWS = [(i, float(i % 3 == 0), [(i % 5, 1.0), (7 + i % 2, 0.5)] if i % 7 else []) for i in range(40)]


def plain_rounds(rounds, shards, eta=0.1, mu=0.01):
    """Every shard goes over its rows in order, from the mean weights of the last round."""
    weights = {}
    for _ in range(rounds):
        learned = []
        for rows in shards:
            run = linear.SgdPass(eta, mu)
            run.start(np.array([*weights], int), np.array([*weights.values()], float))
            for _, label, pairs in rows:
                run.step(np.array([f for f, _ in pairs], int), np.array([v for _, v in pairs], float), label)
            learned.append(dict(zip(*(x.tolist() for x in run.weights()))))
        weights = {f: sum(w.get(f, 0.0) for w in learned) / len(shards) for f in set().union(*learned)}
    return weights


def test_rounds_match_a_plain_loop(spark):
    samples = spark.createDataFrame(ROWS, SAMPLES)
    shard = {r.patient_id: r.shard for r in samples.select(
        "patient_id", (linear.uniform_draw("shard-7", "patient_id") * 3).cast("int").alias("shard")).collect()}
    for n_shards in (1, 3):
        parts = [[r for r in ROWS if n_shards == 1 or shard[r[0]] == s] for s in range(n_shards)]
        want = plain_rounds(3, parts)
        got = {r.feature_id: r.weight for r in linear.sgd_averaged(samples, 3, n_shards, eta=0.1, mu=0.01).collect()}
        assert got.keys() == want.keys()
        assert all(got[f] == pytest.approx(w, abs=1e-12) for f, w in want.items())


def test_a_copied_table_gives_the_same_split(spark, sf0001, out_dir):
    shutil.copytree(sf0001, f"{out_dir}/elsewhere")
    first, second = ({tuple(r) for r in L._split_lines(spark, folder).select("line_id", "split").collect()}
                     for folder in (sf0001, f"{out_dir}/elsewhere"))
    assert first == second and len(first) > 50


def test_many_tasks_rank_as_well_as_one(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

    def area(**options):
        points = sorted((r.fpr, r.tpr) for r in L.sgd_holdout_roc(spark, data, **options).collect())
        return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))

    assert area(n_shards=8, rounds=8) > area() - 0.01
