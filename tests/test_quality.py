"""Quality laws of the learned models, checked on the largest tables.

A model is only worth shipping if it beats the trivial rule of always
predicting the commoner class, and a score is only worth ranking by if its
ROC area exceeds 0.5. Such laws say little on a few hundred test rows, so
these tests run on the sf0.1 tables, where every hold-out has over 1,000 rows.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from medtrail.plans import learning as L
from medtrail.plans.mortality import count_samples

MIN_TEST_ROWS = 1000


@pytest.fixture(scope="module")
def sf01(sf001) -> str:
    return os.path.join(os.path.dirname(sf001), "sf0.1")


def _majority_share(labelled) -> tuple[int, float]:
    r = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("pos")).first()
    return r.n, max(r.pos, r.n - r.pos) / r.n


def _area(points) -> float:
    pts = sorted(((p.fpr, p.tpr) for p in points))
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))


def test_classifiers_beat_the_majority_rule(spark, sf01):
    test = L._split_samples(spark, sf01).filter("split = 'test'")
    n, share = _majority_share(test)
    assert n >= MIN_TEST_ROWS
    got = {r.model: r for r in L.compare_classifiers(spark, sf01).collect()}
    assert set(got) == {"logistic_regression", "linear_svm", "decision_tree"}
    for model, r in got.items():
        assert r.test_rows == n
        assert r.accuracy > share, (model, r.accuracy, share)


def test_validation_schemes_beat_the_majority_rule(spark, sf01):
    _, share = _majority_share(count_samples(spark, sf01))
    assert L.kfold_cross_validation(spark, sf01).first().mean_accuracy > share
    s = L.shuffle_split_validation(spark, sf01).first()
    assert s.test_rows >= MIN_TEST_ROWS and s.mean_accuracy > share


def test_new_patient_recipe_beats_the_majority_rule(spark, sf01):
    r = L.holdout_accuracy(spark, sf01).first()
    assert r.test_rows >= MIN_TEST_ROWS
    assert r.accuracy > r.majority_share


def test_sgd_scores_rank_better_than_chance(spark, sf01, out_dir):
    test_lines = L._split_lines(spark, sf01).filter("split = 'test'").count()
    assert test_lines >= MIN_TEST_ROWS
    assert _area(L.sgd_holdout_roc(spark, sf01, out_dir + "/sgd").collect()) > 0.5
    assert _area(L.ensemble_holdout_roc(spark, sf01, out_dir + "/ensemble").collect()) > 0.5


def test_end_to_end_ensemble_ranks_better_than_chance(spark, sf01, out_dir):
    r = L.mortality_ensemble_end_to_end(spark, sf01, out_dir).first()
    assert r.models == 5 and r.test_rows >= MIN_TEST_ROWS
    assert r.auc > 0.5
