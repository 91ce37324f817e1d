"""Inputs at the edge of what the readers, trainers and clusterings accept."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from medtrail.operators import classify, linear, phenotype, vectors
from medtrail.plans import learning
from medtrail.sources import clinical, files, sinks

SAMPLE = "patient_id bigint, label int, features array<struct<feature_id:int,value:double>>"


def test_words_and_suffixes_are_not_lab_values(spark):
    texts = ["NaN", "5d", "1,234.5", " 7 ", "-2e3", "Infinity", "."]
    columns = [f"c{i}" for i in range(15)]
    raw = spark.createDataFrame([tuple(["x"] * 14 + [t]) for t in texts], ", ".join(f"{c} string" for c in columns))
    assert [r.value for r in clinical.load_lab_results(raw).collect()] == [None, None, 1234.5, 7.0, -2000.0, None, None]


def test_strict_codes_ignore_any_outer_space(spark):
    rows = spark.createDataFrame([("250.00\t",), ("250.00 ",), ("250.01",)], "code string")
    assert [r[0] for r in rows.select(phenotype.code_in("code", ["250.00"], strict=True)).collect()] == [True, True, False]


def test_lines_of_partition_folders_have_their_own_ids(spark, out_dir):
    lines = spark.createDataFrame([("a", "0.5 1:1"), ("b", "1 1:1"), ("c", "0 2:1")], "part string, line string")
    lines.repartition(1).write.partitionBy("part").parquet(out_dir + "/sample_lines.parquet")
    parsed = learning.parsed_lines(spark, out_dir).collect()
    assert len({r[learning.LINE_KEY] for r in parsed}) == 3 and sorted(r.label for r in parsed) == [0.0, 0.5, 1.0]


@pytest.mark.parametrize("layout, first, label", [("label", "1", 1.0), ("id_label", "7 1", 1.0), ("id", "7", None), ("dummy", "1", 1.0)])
def test_svmlight_layouts_read_back(spark, out_dir, layout, first, label):
    sinks.write_svmlight(spark.createDataFrame([(7, 1, [(3, 0.25)])], SAMPLE), out_dir + "/x", layout=layout)
    assert spark.read.text(out_dir + "/x").first()[0] == f"{first} 3:0.250000"
    row = files.read_svmlight(spark, out_dir + "/x", layout).first()
    assert row.label == label and [tuple(f) for f in row.features] == [(3, 0.25)]
    assert not layout.startswith("id") or row.row_id == "7"


def test_shard_weights_are_the_mean_of_separate_passes(spark):
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(0, 2)), [(int(j), 1.0) for j in sorted(rng.choice(9, 3, replace=False))]) for i in range(80)]
    samples = spark.createDataFrame(rows, SAMPLE)
    shard = F.floor(linear.uniform_draw("shard-7", "patient_id") * 3)
    parts = {r.patient_id: r.s for r in samples.select("patient_id", shard.alias("s")).collect()}
    want = np.zeros(9)
    for s in range(3):
        w = np.zeros(9)
        for i, y, pairs in rows:
            if parts[i] == s:
                ids = [j for j, _ in pairs]
                w[ids] += 0.1 * (y - 1 / (1 + np.exp(-w[ids].sum())))
        want += w / 3
    got = {r.feature_id: r.weight for r in linear.sgd_logistic(samples, eta=0.1, n_shards=3).collect()}
    assert [got[j] for j in range(9)] == pytest.approx(list(want))


def test_fewer_samples_than_folds(spark):
    rows = [(i, i % 2, [(i % 2, 1.0)]) for i in range(4)]
    got = classify.kfold_cv(spark.createDataFrame(rows, SAMPLE), k=8).first()
    assert got.mean_accuracy is not None


def test_wide_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELLS_PER_FIT_PARTITION", 100)
    rows = spark.range(20).select(F.col("id").alias("patient_id"), F.array_repeat(F.lit(1.0), 50).alias("z"))
    assert vectors.fit_input(rows, width=50)[0].rdd.getNumPartitions() == 10


def test_dense_rows_from_pairs(spark):
    rows = [(1, [(3, 2.0), (0, 1.0)]), (2, []), (3, [(4, None), (9, 5.0)])]
    table = spark.createDataFrame(rows, "patient_id long, features array<struct<feature_id: int, value: double>>")
    got = {r[0]: r[1] for r in table.select("patient_id", vectors.dense_array("features", 5)).collect()}
    assert got == {1: [1.0, 0, 0, 2.0, 0], 2: [0.0] * 5, 3: [0.0] * 5}


def test_repeated_hold_outs_share_their_vectors(spark, monkeypatch):
    built = []
    vectors_of = classify._vectors
    monkeypatch.setattr(classify, "_vectors", lambda *a: (built.append(a), vectors_of(*a))[1])
    rows = [(i, i % 2, [(i % 2, 1.0)]) for i in range(40)]
    got = classify.shuffle_split_cv(spark.createDataFrame(rows, SAMPLE), 3).first()
    assert (got.repeats, got.test_rows, got.mean_accuracy, len(built)) == (3, 8, 1.0, 1)
