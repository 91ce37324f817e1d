"""Phenotype jobs agree with their SQL statements, row for row."""

import pytest

from medtrail.plans import phenotype as P
from tests.conftest import assert_same_rows

CASES = [
    ("load_medications", P.LOAD_MEDICATIONS_SQL),
    ("load_lab_results", P.LOAD_LAB_RESULTS_SQL),
    ("load_diagnostics", P.LOAD_DIAGNOSTICS_SQL),
    ("read_code_sets", P.READ_CODE_SETS_SQL),
    ("flag_abnormal_labs", P.FLAG_ABNORMAL_LABS_SQL),
    ("filter_by_code_set", P.FILTER_BY_CODE_SET_SQL),
    ("diagnosis_features", P.DIAGNOSIS_FEATURES_SQL),
    ("medication_features", P.MEDICATION_FEATURES_SQL),
    ("lab_features", P.LAB_FEATURES_SQL),
    ("union_features", P.UNION_FEATURES_SQL),
    ("first_order_precedence", P.FIRST_ORDER_PRECEDENCE_SQL),
    ("distinct_patients", P.DISTINCT_PATIENTS_SQL),
    ("cohort_except", P.COHORT_EXCEPT_SQL),
    ("cohort_intersect", P.COHORT_INTERSECT_SQL),
    ("t2dm_phenotype", P.T2DM_PHENOTYPE_SQL),
    ("phenotype_labels_strict", P.PHENOTYPE_LABELS_STRICT_SQL),
    ("phenotype_cases", P.PHENOTYPE_CASES_SQL),
    ("phenotype_controls", P.PHENOTYPE_CONTROLS_SQL),
    ("phenotype_counts", P.PHENOTYPE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf001), sql, sf001)


def test_counts_sum_to_population(spark, sf001):
    counts = {r.phenotype: r.patients for r in P.phenotype_counts(spark, sf001).collect()}
    assert sum(counts.values()) == P.distinct_patients(spark, sf001).count()
    assert set(counts) <= {1, 2, 3}
