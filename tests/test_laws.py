"""Laws of the jobs whose results are not fixed by a SQL statement."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from medtrail.operators import linear, ordering, sampling, vectors
from medtrail.plans import clustering as C
from medtrail.plans import learning as L
from medtrail.plans import mortality as M
from medtrail.plans import phenotype as P


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return M.count_samples(spark, sf001).cache()


def test_positions_match_row_number(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"))
    want = {r.k: r.p for r in df.select("k", (F.row_number().over(Window.orderBy("k")) - 1).alias("p")).collect()}
    for buckets in (1, 3, 16):
        got = {r.k: r.position for r in ordering.positions(df, [F.col("k").asc()], buckets=buckets).collect()}
        assert got == want


def test_running_sums_per_group(spark):
    df = spark.createDataFrame([(g, i, float(i)) for g in range(3) for i in range(50)], "g int, i int, v double")
    got = ordering.running_sums(df, [F.col("i").asc()], {"s": F.col("v")}, partition_by=["g"], buckets=4)
    assert all(r.s == r.i * (r.i + 1) / 2 for r in got.collect())


def test_split_and_bags_do_not_depend_on_partitioning(samples):
    a = {r.patient_id: r.split for r in sampling.train_test_split(samples, 0.2, 7).collect()}
    b = {r.patient_id: r.split for r in sampling.train_test_split(samples.repartition(5), 0.2, 7).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.05
    bags = sampling.bagging_samples(samples, 5, 0.4, 7).select("patient_id", "model_id")
    rows = bags.collect()
    assert len(rows) == len(set(rows))
    assert {r.model_id for r in rows} == {1, 2, 3, 4, 5}
    n = samples.count()
    for m in range(1, 6):
        assert abs(sum(r.model_id == m for r in rows) / n - 0.4) < 0.05
    again = sampling.bagging_samples(samples.repartition(3), 5, 0.4, 7).select("patient_id", "model_id").collect()
    assert sorted(again) == sorted(rows)


def test_shuffle_split_sizes(samples):
    assigned, n_test = sampling.shuffle_split_assign(samples, 5, 0.2, 11)
    counts = {r.repeat: r["count"] for r in assigned.filter("split = 'test'").groupBy("repeat").count().collect()}
    assert n_test == math.ceil(0.2 * samples.count())
    assert counts == {r: n_test for r in range(5)}


def test_classifiers_are_consistent(spark, sf001):
    lr = L.logistic_regression(spark, sf001).collect()
    assert all(0 <= r.probability <= 1 and r.label == int(r.probability > 0.5) for r in lr)
    svm = L.linear_svm(spark, sf001).collect()
    assert all(r.label == int(r.margin > 0) for r in svm)
    cmp = L.compare_classifiers(spark, sf001).collect()
    assert {r.model for r in cmp} == {"logistic_regression", "linear_svm", "decision_tree"}
    for r in cmp:
        assert all(0 <= x <= 1 for x in (r.accuracy, r.precision, r.recall, r.f1))


def test_validation_schemes(spark, sf001):
    k = L.kfold_cross_validation(spark, sf001).first()
    assert k.folds == 5 and 0 <= k.mean_accuracy <= 1
    s = L.shuffle_split_validation(spark, sf001).first()
    assert s.repeats == 5 and 0 <= s.mean_accuracy <= 1


def _assert_roc(points):
    pts = sorted(points, key=lambda r: -r.threshold)
    assert pts[0].threshold == float("inf") and (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
    for a, b in zip(pts, pts[1:]):
        assert b.fpr >= a.fpr and b.tpr >= a.tpr
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)


def test_sgd_rocs(spark, sf001, out_dir):
    _assert_roc(L.sgd_holdout_roc(spark, sf001, out_dir + "/a").collect())
    _assert_roc(L.ensemble_holdout_roc(spark, sf001, out_dir + "/b").collect())
    models = L.train_bagged_ensemble(spark, sf001, out_dir + "/c").collect()
    assert {r.model_id for r in models} == {1, 2, 3, 4, 5}
    assert all(math.isfinite(r.weight) for r in models)


def test_ensemble_end_to_end(spark, sf001, out_dir):
    r = L.mortality_ensemble_end_to_end(spark, sf001, out_dir).first()
    assert r.models == 5 and 0 <= r.auc <= 1 and 0 < r.positives < r.test_rows


def test_new_patients_get_one_label_each(spark, sf001, out_dir):
    got = L.score_new_patients(spark, sf001, out_dir).collect()
    holdout = spark.read.parquet(f"{sf001}/holdout_events.parquet").select("patient_id").distinct().count()
    assert len(got) == holdout == len({r.patient_id for r in got})
    assert {r.label for r in got} <= {0, 1}
    lines = spark.read.text(out_dir + "/predictions").collect()
    assert lines[0].value == "patient_id,label"


def test_standardized_columns(spark, sf001):
    z = np.array([r.z for r in C.standardize_features(spark, sf001).collect()])
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9)
    var = z.var(axis=0, ddof=1)
    assert np.all(np.isclose(var, 1, atol=1e-9) | np.isclose(var, 0, atol=1e-12))


def test_pca_matches_eigenvalues(spark, sf001):
    z = np.array([r.z for r in C.standardize_features(spark, sf001).orderBy("patient_id").collect()])
    pc = np.array([r.pc for r in C.pca_project(spark, sf001).orderBy("patient_id").collect()])
    eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1][:pc.shape[1]]
    assert np.allclose(pc.mean(axis=0), 0, atol=1e-8)
    assert np.allclose(pc.var(axis=0, ddof=1), eig, rtol=1e-6)


def test_gmm_assigns_every_patient_once(spark, sf001):
    got = C.gmm_clusters(spark, sf001).collect()
    ids = [r.patient_id for r in got]
    assert len(ids) == len(set(ids)) and {r.cluster for r in got} <= {0, 1, 2}


def test_clustering_purity_bounds(spark, sf001):
    labels = P.t2dm_phenotype(spark, sf001).groupBy("phenotype").count().collect()
    largest = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    rows = C.phenotype_clustering_purity(spark, sf001).collect()
    assert {(r.method, r.feature_set) for r in rows} == {(m, f) for m in ("kmeans", "gmm", "nmf")
                                                          for f in ("all", "filtered")}
    for r in rows:
        assert largest - 0.05 <= r.purity <= 1.0


def test_nmf_factorize_writes_w(spark, sf001, out_dir):
    w = C.nmf_factorize(spark, sf001, out_dir).collect()
    assert all(len(r.w) == 3 and min(r.w) >= 0 and all(math.isfinite(x) for x in r.w) for r in w)
    h = spark.read.parquet(out_dir + "/H").collect()
    assert {r.i for r in h} == {0, 1, 2} and all(r.value >= 0 for r in h)


@pytest.mark.parametrize("job", [M.cohort_event_statistics, M.count_features, P.t2dm_phenotype,
                                 P.union_features, L.read_svmlight_lines])
def test_no_row_at_a_time_python(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_holdout_accuracy_report(spark, sf001):
    r = L.holdout_accuracy(spark, sf001).first()
    assert r.test_rows > 0 and 0 <= r.accuracy <= 1 and 0.5 <= r.majority_share <= 1


def test_decision_tree_labels(spark, sf001):
    split = L._split_samples(spark, sf001)
    test = split.filter("split = 'test'").select("patient_id", F.col("label").alias("y"),
                                                 F.to_json("features").alias("row"))
    got = L.decision_tree(spark, sf001).join(test, "patient_id")
    assert got.count() == test.count()
    assert got.groupBy("row").agg(F.countDistinct("label").alias("k")).filter("k > 1").count() == 0
    r = got.agg(F.avg((F.col("label") == F.col("y")).cast("double")).alias("acc"),
                F.avg("y").alias("pos")).first()
    assert r.acc >= max(r.pos, 1 - r.pos) - 0.02


def test_components_of_a_flat_spectrum(spark):
    """Against a full decomposition, where eigenvalues lie close together and some features repeat."""
    x = np.random.default_rng(5).standard_normal((400, 120))
    x[:, 100:] = x[:, :20]
    x -= x.mean(axis=0)
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "patient_id long, z array<double>").repartition(3)
    got = np.array([r.pc for r in vectors.pca_project(rows, 6).collect()])
    want = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1][:6]
    assert np.allclose(np.cov(got.T), np.diag(want), rtol=1e-6, atol=1e-6 * want[0])


def test_large_models_score_alike(spark, monkeypatch):
    rng = np.random.default_rng(2)
    pairs = lambda: sorted({int(j): float(rng.standard_normal()) for j in rng.integers(0, 60, 30)}.items())
    samples = spark.createDataFrame([(i, pairs()) for i in range(50)] + [(50, []), (51, None), (52, [(3, None), (999, 1.0)])],
                                    "patient_id long, features array<struct<feature_id: int, value: double>>")
    weights = spark.createDataFrame([(m, j, float(rng.standard_normal())) for m in (1, 2) for j in range(m, 50)],
                                    "model_id int, feature_id int, weight double")
    score = lambda: (sorted(linear.score_ensemble(samples, weights, [1, 2, 3]).collect()),
                     sorted(linear.score_linear(samples, weights.where("model_id = 1")).collect()))
    small = score()
    monkeypatch.setattr(linear, "SMALL_MODEL", 10)
    assert score() == small and len(small[0]) == 53
