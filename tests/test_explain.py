"""The explained mortality model against Newton's method and plain counts."""

from __future__ import annotations

import numpy as np
import pytest

from medtrail.operators.explain import explain_model
from medtrail.plans import learning as L
from medtrail.plans import mortality as M


def objective(x, y, w, b):
    m = x @ w + b
    return np.sum(np.logaddexp(0, m) - y * m) + w @ w / 2


def minimum(x, y):
    design, ridge = np.hstack([x, np.ones((len(x), 1))]), np.diag([1.0] * x.shape[1] + [0.0])
    beta = np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ beta))
        beta -= np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge, design.T @ (p - y) + ridge @ beta)
    return objective(x, y, beta[:-1], beta[-1])


def test_objective_is_near_its_minimum(spark, sf0001):
    got = sorted(L.explain_mortality_model(spark, sf0001).collect())
    samples = M.count_samples(spark, sf0001).collect()
    x, y = np.zeros((len(samples), len(got))), np.array([r.label for r in samples], float)
    for i, r in enumerate(samples):
        for j, value in r.features:
            x[i, j] = value
    held = np.zeros(len(got), int)
    for r in samples:
        held[[j for j, _ in r.features]] += 1
    assert [r.patients for r in got] == held.tolist()
    low = minimum(x, y)
    assert low * (1 - 1e-9) <= objective(x, y, np.array([r.weight for r in got]), got[0].intercept) <= low * 1.0001
    assert all(r.odds_ratio == pytest.approx(np.exp(r.weight)) for r in got)


def test_descriptions_and_a_single_label(spark):
    samples = spark.createDataFrame([(1, 0, [(0, 1.0)]), (2, 0, [(0, 0.5), (1, 1.0)])],
                                    "patient_id long, label int, features array<struct<feature_id: int, value: double>>")
    vocabulary = spark.createDataFrame([(0, "DIAG1"), (1, "LAB2")], "feature_id int, feature string")
    events = spark.createDataFrame([("DIAG1", d) for d in ("b", "a", "b", "a", "c", None, None, None)] + [("LAB2", None)],
                                   "event_id string, event_description string")
    assert sorted(map(tuple, explain_model(samples, vocabulary, events).collect())) == [
        ("DIAG1", "a", 2, None, None, None), ("LAB2", None, 1, None, None, None)]
