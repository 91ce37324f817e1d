"""Small hand-built cases for each boundary of the operators.

All patient records, member ids, codes and values below are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from medtrail.operators import cohorts, features, linear, phenotype, stats
from medtrail.sources import clinical, files, sinks

EVENTS = "patient_id bigint, event_id string, event_description string, event_date date, value double"
MORT = "patient_id bigint, death_date date, label int"
D = dt.date


def events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def mortality(spark, rows):
    return spark.createDataFrame(rows, MORT)


def test_index_date_of_deceased_without_events(spark):
    ev = events(spark, [(2, "DIAG1", None, D(3000, 1, 1), 1.0)])
    m = mortality(spark, [(1, D(3397, 9, 3), 1)])
    got = {r.patient_id: (r.index_date, r.deceased) for r in cohorts.index_dates(ev, m).collect()}
    assert got[1] == (D(3397, 8, 4), True)
    assert got[2] == (D(3000, 1, 1), False)


def test_alive_index_date_counts_rows_without_value(spark):
    ev = events(spark, [(1, "LAB1", None, D(3000, 1, 1), 5.0), (1, "LAB1", None, D(3000, 2, 1), None)])
    got = cohorts.index_dates(ev, mortality(spark, [])).first()
    assert got.index_date == D(3000, 2, 1)


def test_window_offsets_exact(spark):
    m = mortality(spark, [(1, D(3000, 1, 31), 1)])
    idx = D(3000, 1, 1)
    rows = [(1, f"E{o}", None, idx - dt.timedelta(days=o), 1.0) for o in (-1, 0, 2000, 2001)]
    kept = {r.event_id for r in cohorts.observation_window(events(spark, rows), m).collect()}
    assert kept == {"E0", "E2000"}


def test_deceased_with_only_late_events_has_index_but_no_sample(spark):
    m = mortality(spark, [(1, D(3000, 3, 1), 1)])
    rows = [(1, "DIAG1", None, D(3000, 2, 15), 1.0), (2, "DIAG1", None, D(3000, 1, 1), 1.0)]
    ev = events(spark, rows)
    assert {r.patient_id for r in cohorts.index_dates(ev, m).collect()} == {1, 2}
    samples = features.count_samples(ev, m)["samples"]
    assert {r.patient_id for r in samples.collect()} == {2}


def test_statistics_of_one_day(spark):
    ev = events(spark, [(1, "DIAG1", None, D(3000, 1, 1), 1.0)] * 3)
    got = {r.measure: (r.min_value, r.max_value) for r in stats.cohort_report(ev, mortality(spark, [])).collect()}
    assert got == {"event_count": (3, 3), "encounter_count": (1, 1), "record_length": (0, 0)}


def test_repeated_outcome_rows_do_not_multiply_events(spark):
    ev = events(spark, [(1, "DIAG1", None, D(3000, 1, 1), 1.0), (1, "DIAG2", None, D(3000, 1, 2), 1.0)])
    m = mortality(spark, [(1, D(3001, 1, 1), 1), (1, D(3002, 1, 1), 1), (1, D(3001, 1, 1), 1)])
    assert cohorts.deceased_events(ev, m).count() == 2
    assert cohorts.tag_outcomes(ev, m).count() == 2
    report = {r.measure: r.max_value for r in stats.cohort_report(ev, m).collect()}
    assert report["event_count"] == 2
    assert cohorts.tag_outcomes(ev, m).first().death_date == D(3001, 1, 1)


def test_top_codes_tie_goes_to_smaller_code(spark):
    rows = []
    for i, code in enumerate(["DIAG1", "DIAG2", "DIAG3", "DIAG4"]):
        rows += [(1, code, None, D(3000, 1, 1), 1.0)] * (10 - i)
    rows += [(1, "DIAG9", None, D(3000, 1, 1), 1.0)] * 2 + [(1, "DIAG10", None, D(3000, 1, 1), 1.0)] * 2
    rows += [(1, "OTHER", None, D(3000, 1, 1), 1.0)] * 50
    got = stats.top_codes(events(spark, rows), mortality(spark, [])).orderBy("rank").collect()
    assert [r.event_id for r in got] == ["DIAG1", "DIAG2", "DIAG3", "DIAG4", "DIAG10"]


def test_lab_aggregations(spark):
    rows = [(1, "LAB7", None, D(3000, 1, 1), v) for v in (2.0, 4.0, None, float("nan"))]
    ev = events(spark, rows)
    assert features.count_features(ev).first().value == 2
    assert features.mixed_features(ev).first().value == 2
    assert features.sum_features(ev).first().value == 6
    labs = spark.createDataFrame([("p", None, "lab7", v) for v in (2.0, 4.0, None)],
                                 "patient_id string, result_time timestamp, test_name string, value double")
    assert phenotype.lab_features(labs).first().value == 3


def test_vocabulary_is_byte_ordered(spark):
    t = spark.createDataFrame([(1, "DIAG9", 1.0), (2, "DIAG10", 1.0), (3, "DIAG9", 2.0), (1, "LAB1", 1.0)],
                              "patient_id bigint, event_id string, value double")
    got = {r.feature: r.feature_id for r in features.build_vocabulary(t).collect()}
    assert got == {"DIAG10": 0, "DIAG9": 1, "LAB1": 2}


def test_max_normalize_handles_zero_maximum(spark):
    t = spark.createDataFrame([(1, "A", 1.0), (2, "A", 4.0), (1, "Z", 0.0), (2, "Z", 0.0)],
                              "patient_id bigint, event_id string, value double")
    got = {(r.patient_id, r.event_id): r.value for r in features.max_normalize(t).collect()}
    assert got == {(1, "A"): 0.25, (2, "A"): 1.0, (1, "Z"): 0.0, (2, "Z"): 0.0}


def test_svmlight_format_and_parse(spark):
    samples = spark.createDataFrame(
        [(1, 1, [(3, 0.5), (0, 0.0625)]), (2, 0, [])],
        "patient_id bigint, label int, features array<struct<feature_id:int,value:double>>")
    lines = {r.patient_id: r.line for r in sinks.format_svmlight(samples, 3).collect()}
    assert lines == {1: "1 0:0.063 3:0.500", 2: "0"}
    parsed = files.parse_svmlight(spark.createDataFrame([("1 0:0.063 3:0.500  ",), ("0",)], "line string"))
    got = [(r.label, [(p.feature_id, p.value) for p in r.features]) for r in parsed.collect()]
    assert got == [(1.0, [(0, 0.063), (3, 0.5)]), (0.0, [])]


def test_svmlight_round_trip_through_files(spark, out_dir):
    samples = spark.createDataFrame(
        [(5, 1, [(0, 1.0), (7, 0.123456)]), (3, 0, [(2, 0.5)]), (9, 1, [])],
        "patient_id bigint, label int, features array<struct<feature_id:int,value:double>>")
    sinks.write_svmlight(samples, out_dir + "/s")
    lines = [r.value for r in spark.read.text(out_dir + "/s").collect()]
    assert lines == ["0 2:0.500000", "1 0:1.000000 7:0.123456", "1"]
    back = files.read_svmlight(spark, out_dir + "/s").collect()
    assert sorted((r.label, len(r.features)) for r in back) == [(0.0, 1), (1.0, 0), (1.0, 2)]


def test_loaders(spark):
    # made-up raw extract rows
    labs = spark.createDataFrame(
        [(1, "MBR1", 1, "s", "p", "t", "o", "f", "2010-01-01T00:00:00Z", "u", "r", "Glucose", None, None, "1,234.5"),
         (2, "mbr1", 1, "s", "p", "t", "o", "f", "2010-01-01 at 00:00:00Z", "u", "r", "HbA1c", None, None, ""),
         (3, "MBR2", 1, "s", "p", "t", "o", "f", "2010-01-01T00:00:00-0500", "u", "r", "x", None, None, "abc")],
        ",".join(f"c{i} {'bigint' if i in (0, 2) else 'string'}" for i in range(15)))
    got = [(r.patient_id, r.result_time, r.test_name, r.value) for r in clinical.load_lab_results(labs).collect()]
    assert got == [("mbr1", dt.datetime(2010, 1, 1), "glucose", 1234.5),
                   ("mbr2", dt.datetime(2010, 1, 1, 5), "x", None)]
    enc = spark.createDataFrame([(1, "MBR1", "2010-01-01T00:00:00Z"), (2, "MBR2", "bad")],
                                "encounter_id bigint, member_id string, encounter_datetime string")
    dx = spark.createDataFrame([(1, "V77.1 "), (3, "250.00")], "encounter_id bigint, code string")
    got = sorted((r.patient_id, r.code) for r in clinical.load_diagnostics(enc, dx).collect())
    assert got == [("mbr1", "v77.1 "), ("mbr2", None)]


def _pheno_inputs(spark, meds, labs, dx):
    m = spark.createDataFrame(meds, "patient_id string, order_time timestamp, medicine string")
    lab = spark.createDataFrame(labs, "patient_id string, result_time timestamp, test_name string, value double")
    d = spark.createDataFrame(dx, "patient_id string, event_time timestamp, code string")
    return m, lab, d


def test_case_needs_strictly_earlier_type2_order(spark):
    t = dt.datetime(2010, 1, 1)
    meds = [("a", t, "metformin"), ("a", t, "lantus"),
            ("b", t, "metformin"), ("b", t + dt.timedelta(days=1), "lantus"),
            ("c", t, "lantus")]
    dx = [(p, t, "250.00") for p in "abcd"]
    m, lab, d = _pheno_inputs(spark, meds, [], dx)
    labels = {r.patient_id: r.phenotype for r in phenotype.phenotype_labels(m, lab, d).collect()}
    assert labels == {"a": 3, "b": 1, "c": 1, "d": 1}
    branches = {r.patient_id: r.branch for r in phenotype.phenotype_cases(m, lab, d).collect()}
    assert branches == {"b": "c", "c": "b", "d": "a"}


def test_controls_default_and_strict(spark):
    t = dt.datetime(2010, 1, 1)
    labs = [("n", t, "glucose", 109.0), ("h", t, "glucose", 110.0),
            ("m", t, "glucose", 100.0), ("m", t, "hba1c", 7.0), ("x", t, "glucose", 100.0)]
    dx = [("n", t, "401.1"), ("h", t, "401.1"), ("m", t, "401.1"), ("x", t, "v77.1"), ("z", t, None)]
    m, lab, d = _pheno_inputs(spark, [], labs, dx)
    default = {r.patient_id: r.phenotype for r in phenotype.phenotype_labels(m, lab, d).collect()}
    strict = {r.patient_id: r.phenotype for r in phenotype.phenotype_labels(m, lab, d, strict=True).collect()}
    assert default == {"n": 2, "h": 3, "m": 2, "x": 2, "z": 3}
    assert strict == {"n": 2, "h": 3, "m": 3, "x": 3, "z": 3}


def test_population_needs_a_diagnosis_row(spark):
    t = dt.datetime(2010, 1, 1)
    m, lab, d = _pheno_inputs(spark, [("q", t, "metformin")], [("q", t, "glucose", 90.0)], [("p", t, None)])
    assert {r.patient_id for r in phenotype.phenotype_labels(m, lab, d).collect()} == {"p"}


def test_abnormal_flag_thresholds(spark):
    labs = spark.createDataFrame([("p", None, "glucose", 110.0), ("p", None, "glucose", 109.9),
                                  ("p", None, "hba1c", 6.0), ("p", None, "hba1c", None), ("p", None, "other", 1e9)],
                                 "patient_id string, result_time timestamp, test_name string, value double")
    assert [r.abnormal for r in phenotype.flag_abnormal_labs(labs).collect()] == [True, False, True, False, False]


def _samples(spark, rows):
    return spark.createDataFrame(rows, "patient_id bigint, label int, features array<struct<feature_id:int,value:double>>")


def test_sgd_hand_case(spark):
    s = _samples(spark, [(1, 1, [(0, 1.0), (2, 0.5)])])
    got = {r.feature_id: r.weight for r in linear.sgd_logistic(s, eta=0.1).collect()}
    assert got == pytest.approx({0: 0.05, 2: 0.025})


def test_sgd_one_shard_equals_sequential_loop(spark):
    rng = np.random.default_rng(3)
    rows = []
    for pid in range(60):
        ids = sorted(rng.choice(20, size=rng.integers(0, 6), replace=False).tolist())
        rows.append((pid, int(rng.integers(0, 2)), [(int(i), float(rng.random())) for i in ids]))
    eta, mu = 0.3, 0.05
    w = np.zeros(20)
    for _, y, feats in rows:
        ids = [i for i, _ in feats]
        x = np.array([v for _, v in feats])
        p = 1 / (1 + np.exp(-(w[ids] @ x))) if ids else 0.5
        w = w * (1 - 2 * eta * mu)
        w[ids] += eta * (y - p) * x
    got = {r.feature_id: r.weight for r in linear.sgd_logistic(_samples(spark, rows), eta=eta, mu=mu,
                                                                 n_shards=1).collect()}
    seen = {i for _, _, f in rows for i, _ in f}
    assert set(got) == seen
    for i in seen:
        assert got[i] == pytest.approx(w[i], rel=1e-9, abs=1e-12)


def test_sgd_shards_average_weights(spark):
    rows = [(pid, pid % 2, [(pid % 5, 1.0)]) for pid in range(40)]
    s = _samples(spark, rows)
    two = {r.feature_id: r.weight for r in linear.sgd_logistic(s, eta=0.1, n_shards=2).collect()}
    assert set(two) == {0, 1, 2, 3, 4}
    assert all(abs(v) < 1 for v in two.values())


def test_scoring_edges(spark):
    s = _samples(spark, [(1, 0, []), (2, 0, [(0, 1.0)]), (3, 1, [(1, 1.0)])])
    w = spark.createDataFrame([(0, -1000.0)], "feature_id int, weight double")
    got = {r.patient_id: (r.margin, r.probability, r.label) for r in linear.score_linear(s, w).collect()}
    assert got == {1: (0.0, 0.5, 0), 2: (-1000.0, 0.0, 0), 3: (0.0, 0.5, 0)}


def test_ensemble_averages_probabilities(spark):
    s = _samples(spark, [(1, 0, [(0, 1.0)])])
    w = spark.createDataFrame([(1, 0, 2.0), (2, 0, -1.0)], "model_id int, feature_id int, weight double")
    got = linear.score_ensemble(s, w, [1, 2, 3]).first()
    sig = lambda z: 1 / (1 + np.exp(-z))
    assert got.score == pytest.approx((sig(2.0) + sig(-1.0) + 0.5) / 3)


def test_normalize_events_parses_text(spark):
    raw = spark.createDataFrame([("1", "DIAG1", "x", "3397-09-03", "1.5"), ("2", "LAB1", None, "bad", "n/a")],
                                "patient_id string, event_id string, event_description string, "
                                "event_date string, value string")
    got = [(r.event_date, r.value) for r in cohorts.normalize_events(raw).collect()]
    assert got == [(D(3397, 9, 3), 1.5), (None, None)]


def test_each_bagged_model_is_a_pass_over_its_own_bag(spark):
    rng = np.random.default_rng(5)
    rows = []
    for pid in range(80):
        ids = sorted(rng.choice(12, size=rng.integers(1, 5), replace=False).tolist())
        rows.append((pid, int(rng.integers(0, 2)), [(int(i), float(rng.random())) for i in ids]))
    s = _samples(spark, rows)
    from medtrail.operators.sampling import bagging_samples
    bags = {}
    for r in bagging_samples(s, 3, 0.5, seed=9).select("model_id", "patient_id").collect():
        bags.setdefault(r.model_id, set()).add(r.patient_id)
    got = {}
    for r in linear.train_ensemble(s, 3, 0.5, eta=0.2, seed=9).collect():
        got[(r.model_id, r.feature_id)] = r.weight
    by_id = {pid: (y, f) for pid, y, f in rows}
    for m, members in bags.items():
        w = np.zeros(12)
        for pid in sorted(members):
            y, feats = by_id[pid]
            ids = [i for i, _ in feats]
            x = np.array([v for _, v in feats])
            w[ids] += 0.2 * (y - 1 / (1 + np.exp(-(w[ids] @ x)))) * x
        for i in {i for pid in members for i, _ in by_id[pid][1]}:
            assert got[(m, i)] == pytest.approx(w[i], rel=1e-9, abs=1e-12)
