"""Jobs over the raw clinical extracts: loaders, code lists, features and phenotypes.

Each job reads ``encounters``, ``encounter_dx``, ``medication_orders``,
``lab_results`` and ``candidate_codes`` as it needs from one folder. The
``*_SQL`` constants state the same results in DuckDB SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtrail.functions.codes import T2DM
from medtrail.functions.expressions import ZONED_TIMESTAMP_PATTERN
from medtrail.operators import features as feat
from medtrail.operators import phenotype as ph
from medtrail.plans.common import tables
from medtrail.sources.clinical import load_diagnostics as _load_dx
from medtrail.sources.clinical import load_lab_results as _load_labs
from medtrail.sources.clinical import load_medications as _load_meds
from medtrail.sources.files import read_code_sets as _read_code_sets


def _sql_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in dict.fromkeys(values)) + ")"


def _sql_strict_list(values) -> str:
    return _sql_list(sorted({v.strip().lower() for v in values}))


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{ZONED_TIMESTAMP_PATTERN[1:-1]}') "
            f"THEN timezone('UTC', TRY_CAST({col} AS TIMESTAMPTZ)) END")


_MEDS = (f"meds AS (SELECT lower(member_id) AS patient_id, {_ts('order_datetime')} AS order_time, "
         "lower(drug_name) AS medicine FROM medication_orders)")
_LABS = (f"labs AS (SELECT lower(member_id) AS patient_id, {_ts('result_datetime')} AS result_time, "
         "lower(test_name) AS test_name, TRY_CAST(replace(numeric_result, ',', '') AS DOUBLE) AS value "
         "FROM lab_results WHERE numeric_result IS NOT NULL AND numeric_result <> '')")
_DX = (f"dx AS (SELECT lower(e.member_id) AS patient_id, {_ts('e.encounter_datetime')} AS event_time, "
       "lower(d.code) AS code FROM encounters e LEFT JOIN encounter_dx d ON e.encounter_id = d.encounter_id)")
_CODES = "codes AS (SELECT DISTINCT code_list, lower(code) AS code FROM candidate_codes)"


def _abnormal_sql(name: str = "test_name", value: str = "value") -> str:
    parts = [f"({name} = '{t}' AND {value} >= {limit})" for t, limit in T2DM.abnormal_thresholds]
    return "coalesce(" + " OR ".join(parts) + ", false)"


def _in(col: str, values, strict: bool) -> str:
    return f"trim({col}) IN {_sql_strict_list(values)}" if strict else f"{col} IN {_sql_list(values)}"


def phenotype_flags_sql(strict: bool) -> str:
    """CTEs ending in ``flags`` (per-patient rule flags) and ``pheno`` (patient_id, phenotype)."""
    control = ("f.glucose_test AND NOT f.abnormal_lab AND NOT f.related_dx" if strict
               else "f.normal_glucose AND NOT f.related_dx")
    return f"""
{_MEDS},
{_LABS},
{_DX},
dxf AS (
  SELECT patient_id,
         coalesce(bool_or(coalesce({_in('code', T2DM.type1_diagnoses, strict)}, false)), false) AS type1_dx,
         coalesce(bool_or(coalesce({_in('code', T2DM.type2_diagnoses, strict)}, false)), false) AS type2_dx,
         coalesce(bool_or(coalesce({_in('code', T2DM.related_diagnoses, strict)}, false)), false) AS related_dx
  FROM dx GROUP BY patient_id),
medf AS (
  SELECT patient_id,
         bool_or(coalesce({_in('medicine', T2DM.type1_drugs, strict)}, false)) AS type1_drug,
         bool_or(coalesce({_in('medicine', T2DM.type2_drugs, strict)}, false)) AS type2_drug,
         min(CASE WHEN {_in('medicine', T2DM.type1_drugs, strict)} THEN order_time END) AS first_type1,
         min(CASE WHEN {_in('medicine', T2DM.type2_drugs, strict)} THEN order_time END) AS first_type2
  FROM meds GROUP BY patient_id),
labf AS (
  SELECT patient_id,
         bool_or(coalesce(contains(test_name, 'glucose') AND NOT {_abnormal_sql()}, false)) AS normal_glucose,
         bool_or(coalesce(contains(test_name, 'glucose'), false)) AS glucose_test,
         bool_or({_abnormal_sql()}) AS abnormal_lab
  FROM labs GROUP BY patient_id),
f0 AS (
  SELECT d.patient_id, d.type1_dx, d.type2_dx, d.related_dx,
         coalesce(m.type1_drug, false) AS type1_drug, coalesce(m.type2_drug, false) AS type2_drug,
         coalesce(m.first_type2 < m.first_type1, false) AS type2_first,
         coalesce(l.normal_glucose, false) AS normal_glucose, coalesce(l.glucose_test, false) AS glucose_test,
         coalesce(l.abnormal_lab, false) AS abnormal_lab
  FROM dxf d LEFT JOIN medf m ON d.patient_id = m.patient_id LEFT JOIN labf l ON d.patient_id = l.patient_id),
f1 AS (
  SELECT *, (NOT type1_dx AND type2_dx AND (NOT type1_drug OR NOT type2_drug OR type2_first)) AS is_case
  FROM f0),
flags AS (
  SELECT f.*, CASE WHEN NOT f.type1_drug THEN 'a' WHEN NOT f.type2_drug THEN 'b' WHEN f.type2_first THEN 'c' END
         AS branch, (NOT f.is_case AND {control}) AS is_control
  FROM f1 f),
pheno AS (
  SELECT patient_id, CAST(CASE WHEN is_case THEN 1 WHEN is_control THEN 2 ELSE 3 END AS INTEGER) AS phenotype
  FROM flags)"""


LOAD_MEDICATIONS_SQL = f"WITH {_MEDS} SELECT patient_id, order_time, medicine FROM meds"
LOAD_LAB_RESULTS_SQL = f"WITH {_LABS} SELECT patient_id, result_time, test_name, value FROM labs"
LOAD_DIAGNOSTICS_SQL = f"WITH {_DX} SELECT patient_id, event_time, code FROM dx"
READ_CODE_SETS_SQL = f"WITH {_CODES} SELECT code_list, code FROM codes"
FLAG_ABNORMAL_LABS_SQL = (f"WITH {_LABS} SELECT patient_id, result_time, test_name, value, "
                          f"{_abnormal_sql()} AS abnormal FROM labs")
FILTER_BY_CODE_SET_SQL = f"""WITH {_MEDS}, {_LABS}, {_DX}, {_CODES}
SELECT 'diagnostic' AS domain, patient_id, event_time AS time, code FROM dx
 WHERE code IN (SELECT code FROM codes WHERE code_list = 'diagnostic')
UNION ALL
SELECT 'medication', patient_id, order_time, medicine FROM meds
 WHERE medicine IN (SELECT code FROM codes WHERE code_list = 'medication')
UNION ALL
SELECT 'lab', patient_id, result_time, test_name FROM labs
 WHERE test_name IN (SELECT code FROM codes WHERE code_list = 'lab')"""
DIAGNOSIS_FEATURES_SQL = (f"WITH {_DX} SELECT patient_id, code, CAST(count(*) AS DOUBLE) AS value FROM dx "
                          "WHERE code IS NOT NULL GROUP BY patient_id, code")
MEDICATION_FEATURES_SQL = (f"WITH {_MEDS} SELECT patient_id, medicine, CAST(count(*) AS DOUBLE) AS value "
                           "FROM meds GROUP BY patient_id, medicine")
LAB_FEATURES_SQL = (f"WITH {_LABS} SELECT patient_id, test_name, avg(value) AS value FROM labs "
                    "WHERE value IS NOT NULL GROUP BY patient_id, test_name")
UNION_FEATURES_SQL = f"""WITH {_MEDS}, {_LABS}, {_DX}
SELECT patient_id, 'diagnostic:' || code AS feature, CAST(count(*) AS DOUBLE) AS value FROM dx
 WHERE code IS NOT NULL GROUP BY patient_id, code
UNION ALL
SELECT patient_id, 'medication:' || medicine, CAST(count(*) AS DOUBLE) FROM meds GROUP BY patient_id, medicine
UNION ALL
SELECT patient_id, 'lab:' || test_name, avg(value) FROM labs WHERE value IS NOT NULL GROUP BY patient_id, test_name"""
FIRST_ORDER_PRECEDENCE_SQL = f"""WITH {_MEDS}
SELECT patient_id,
       min(CASE WHEN medicine IN {_sql_list(T2DM.type1_drugs)} THEN order_time END) AS first_type1,
       min(CASE WHEN medicine IN {_sql_list(T2DM.type2_drugs)} THEN order_time END) AS first_type2,
       min(CASE WHEN medicine IN {_sql_list(T2DM.type2_drugs)} THEN order_time END)
         < min(CASE WHEN medicine IN {_sql_list(T2DM.type1_drugs)} THEN order_time END) AS type2_first
FROM meds GROUP BY patient_id"""
DISTINCT_PATIENTS_SQL = f"WITH {_DX} SELECT DISTINCT patient_id FROM dx"
COHORT_EXCEPT_SQL = f"""WITH {_DX}
SELECT DISTINCT patient_id FROM dx WHERE code IN {_sql_list(T2DM.type2_diagnoses)}
EXCEPT
SELECT patient_id FROM dx WHERE code IN {_sql_list(T2DM.type1_diagnoses)}"""
COHORT_INTERSECT_SQL = f"""WITH {_MEDS}
SELECT DISTINCT patient_id FROM meds WHERE medicine IN {_sql_list(T2DM.type1_drugs)}
INTERSECT
SELECT patient_id FROM meds WHERE medicine IN {_sql_list(T2DM.type2_drugs)}"""
T2DM_PHENOTYPE_SQL = f"WITH {phenotype_flags_sql(False)} SELECT patient_id, phenotype FROM pheno"
PHENOTYPE_LABELS_STRICT_SQL = f"WITH {phenotype_flags_sql(True)} SELECT patient_id, phenotype FROM pheno"
PHENOTYPE_CASES_SQL = f"WITH {phenotype_flags_sql(False)} SELECT patient_id, branch FROM flags WHERE is_case"
PHENOTYPE_CONTROLS_SQL = f"WITH {phenotype_flags_sql(False)} SELECT patient_id FROM flags WHERE is_control"
PHENOTYPE_COUNTS_SQL = (f"WITH {phenotype_flags_sql(False)} SELECT phenotype, CAST(count(*) AS BIGINT) AS patients "
                        "FROM pheno GROUP BY phenotype")


# ------------------------------------------------------------------- views

def clinical_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three parsed views: ``meds``, ``labs`` and ``dx``."""
    enc, dx, meds, labs = tables(spark, data_dir, "encounters", "encounter_dx", "medication_orders", "lab_results")
    return {"meds": _load_meds(meds), "labs": _load_labs(labs), "dx": _load_dx(enc, dx)}


def code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate lists (code_list, code), lower-cased and distinct."""
    return _read_code_sets(tables(spark, data_dir, "candidate_codes")[0])


def code_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One candidate list as a one-column table of codes."""
    return code_sets(spark, data_dir).filter(F.col("code_list") == name).select("code")


# -------------------------------------------------------------------- jobs

def load_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw medication orders as (patient_id, order_time, medicine)."""
    return _load_meds(tables(spark, data_dir, "medication_orders")[0])


def load_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lab results as (patient_id, result_time, test_name, value)."""
    return _load_labs(tables(spark, data_dir, "lab_results")[0])


def load_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters with their codes as (patient_id, event_time, code)."""
    enc, dx = tables(spark, data_dir, "encounters", "encounter_dx")
    return _load_dx(enc, dx)


def read_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three candidate code lists."""
    return code_sets(spark, data_dir)


def flag_abnormal_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows flagged at or above their test's threshold."""
    return ph.flag_abnormal_labs(load_lab_results(spark, data_dir))


def filter_by_code_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each domain whose code is in that domain's candidate list."""
    v = clinical_views(spark, data_dir)
    parts = [
        ph.filter_by_codes(v["dx"], "code", code_list(spark, data_dir, "diagnostic"))
        .select(F.lit("diagnostic").alias("domain"), "patient_id", F.col("event_time").alias("time"), "code"),
        ph.filter_by_codes(v["meds"], "medicine", code_list(spark, data_dir, "medication"))
        .select(F.lit("medication").alias("domain"), "patient_id", F.col("order_time").alias("time"),
                F.col("medicine").alias("code")),
        ph.filter_by_codes(v["labs"], "test_name", code_list(spark, data_dir, "lab"))
        .select(F.lit("lab").alias("domain"), "patient_id", F.col("result_time").alias("time"),
                F.col("test_name").alias("code")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def diagnosis_features(spark: SparkSession, data_dir: str, filtered: bool = False) -> DataFrame:
    """Diagnosis counts per patient and code (all codes, or the candidate list)."""
    codes = code_list(spark, data_dir, "diagnostic") if filtered else None
    return ph.diagnosis_features(load_diagnostics(spark, data_dir), codes)


def medication_features(spark: SparkSession, data_dir: str, filtered: bool = False) -> DataFrame:
    """Order counts per patient and medicine (all, or the candidate list)."""
    codes = code_list(spark, data_dir, "medication") if filtered else None
    return ph.medication_features(load_medications(spark, data_dir), codes)


def lab_features(spark: SparkSession, data_dir: str, filtered: bool = False) -> DataFrame:
    """Mean lab value per patient and test (all, or the candidate list)."""
    codes = code_list(spark, data_dir, "lab") if filtered else None
    return ph.lab_features(load_lab_results(spark, data_dir), codes)


def union_features(spark: SparkSession, data_dir: str, filtered: bool = False) -> DataFrame:
    """Domain-prefixed union of diagnosis, medication and lab features."""
    return feat.union_features(diagnostic=diagnosis_features(spark, data_dir, filtered),
                               medication=medication_features(spark, data_dir, filtered),
                               lab=lab_features(spark, data_dir, filtered))


def first_order_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """First type 1 and type 2 drug order per patient, and which came first."""
    return ph.first_order_precedence(load_medications(spark, data_dir))


def distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phenotyping population: patients with a diagnostics row."""
    return ph.distinct_patients(load_diagnostics(spark, data_dir))


def cohort_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with a type 2 diagnosis and no type 1 diagnosis."""
    dx = load_diagnostics(spark, data_dir)
    return ph.cohort_except(dx.filter(ph.code_in("code", T2DM.type2_diagnoses)),
                            dx.filter(ph.code_in("code", T2DM.type1_diagnoses)))


def cohort_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients ordered both a type 1 and a type 2 drug."""
    meds = load_medications(spark, data_dir)
    return ph.cohort_intersect(meds.filter(ph.code_in("medicine", T2DM.type1_drugs)),
                               meds.filter(ph.code_in("medicine", T2DM.type2_drugs)))


def t2dm_phenotype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole phenotype job: one label per population patient (1 case, 2 control, 3 other)."""
    v = clinical_views(spark, data_dir)
    return ph.phenotype_labels(v["meds"], v["labs"], v["dx"])


def phenotype_labels_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels under trimmed matching and the stricter control rule."""
    v = clinical_views(spark, data_dir)
    return ph.phenotype_labels(v["meds"], v["labs"], v["dx"], strict=True)


def phenotype_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case patients with their admitting branch."""
    v = clinical_views(spark, data_dir)
    return ph.phenotype_cases(v["meds"], v["labs"], v["dx"])


def phenotype_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control patients under the default rule."""
    v = clinical_views(spark, data_dir)
    return ph.phenotype_controls(v["meds"], v["labs"], v["dx"])


def phenotype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per phenotype class."""
    return ph.phenotype_counts(t2dm_phenotype(spark, data_dir))
