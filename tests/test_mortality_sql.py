"""Mortality jobs agree with their SQL statements, row for row."""

import pytest

from medtrail.plans import mortality as M
from tests.conftest import assert_same_rows

CASES = [
    ("deceased_events", M.DECEASED_EVENTS_SQL),
    ("alive_events", M.ALIVE_EVENTS_SQL),
    ("tag_outcomes", M.TAG_OUTCOMES_SQL),
    ("days_to_index", M.DAYS_TO_INDEX_SQL),
    ("observation_window", M.OBSERVATION_WINDOW_SQL),
    ("categorize_events", M.CATEGORIZE_EVENTS_SQL),
    ("drop_missing_values", M.DROP_MISSING_VALUES_SQL),
    ("patient_labels", M.PATIENT_LABELS_SQL),
    ("event_value_summary", M.EVENT_VALUE_SUMMARY_SQL),
    ("count_features", M.COUNT_FEATURES_SQL),
    ("mixed_features", M.MIXED_FEATURES_SQL),
    ("sum_features", M.SUM_FEATURES_SQL),
    ("encode_features", M.ENCODE_FEATURES_SQL),
    ("max_normalize", M.MAX_NORMALIZE_SQL),
    ("sparse_rows", M.SPARSE_ROWS_SQL),
    ("cohort_event_statistics", M.COHORT_EVENT_STATISTICS_SQL),
    ("top_event_codes", M.TOP_EVENT_CODES_SQL),
    ("survival_by_diagnosis", M.SURVIVAL_BY_DIAGNOSIS_SQL),
]

STORING = [
    ("index_dates", M.INDEX_DATES_SQL),
    ("build_vocabulary", M.BUILD_VOCABULARY_SQL),
    ("mortality_count_samples", M.MORTALITY_COUNT_SAMPLES_SQL),
    ("mortality_mixed_samples", M.MORTALITY_MIXED_SAMPLES_SQL),
    ("write_svmlight_samples", M.WRITE_SVMLIGHT_SAMPLES_SQL),
    ("event_audit", M.EVENT_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(M, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", STORING, ids=[c[0] for c in STORING])
def test_storing_job_matches_sql(spark, sf001, out_dir, name, sql):
    assert_same_rows(getattr(M, name)(spark, sf001, out_dir=out_dir), sql, sf001)


def test_partitions_into_cohorts(spark, sf001):
    events = spark.read.parquet(f"{sf001}/patient_events.parquet")
    dead, alive = M.deceased_events(spark, sf001), M.alive_events(spark, sf001)
    assert dead.count() + alive.count() == events.count()
    assert dead.join(alive, "patient_id", "left_semi").count() == 0
