"""Nearest patients against a dense product of all rows."""

import numpy as np
import pytest

from medtrail.operators import features
from medtrail.plans import learning as L

ROWS = "patient_id long, features array<struct<feature_id: int, value: double>>"


def dense(rows, width):
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        for f, v in r[1]:
            out[i, f] = v
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def check(got, asked, searched, k, width=4000):
    """Every similarity is exact and every patient has the best ones."""
    scores = dense(asked, width) @ dense(searched, width).T
    column, rows = {r[0]: j for j, r in enumerate(searched)}, {r[0]: i for i, r in enumerate(asked)}
    by_patient = {}
    for r in got:
        assert r.similarity == pytest.approx(scores[rows[r.patient_id], column[r.neighbour_id]], abs=1e-12)
        by_patient.setdefault(r.patient_id, []).append(r)
    for patient, i in rows.items():
        found = sorted(by_patient.get(patient, []), key=lambda r: r.rank)
        want = np.sort(scores[i][scores[i] > 0])[::-1][:k]
        assert [r.rank for r in found] == list(range(1, len(want) + 1))
        assert np.allclose([r.similarity for r in found], want, atol=1e-12)


def test_matches_dense_product(spark, sf001):
    got = L.similar_patients(spark, sf001).collect()
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    built = features.mixed_samples(table("patient_events"), table("mortality"), table("feature_map"))
    labelled = [(r.patient_id, r.features, r.label) for r in built["samples"].collect()]
    new = L._new_patient_rows(table("holdout_events"), table("feature_map"), built["maxima"]).collect()
    check(got, new, labelled, 10)
    labels = {r[0]: r[2] for r in labelled}
    assert all(r.label == labels[r.neighbour_id] for r in got)
