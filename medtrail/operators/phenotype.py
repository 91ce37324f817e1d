"""Rule-based type 2 diabetes phenotyping over diagnoses, medications and labs.

The population is every patient with a diagnosis row. All rules reduce to one
flag table per patient: three aggregations keyed by ``patient_id`` (one per
domain) and two left joins on the same key, which Spark runs without further
shuffles because each aggregate is already hash-partitioned on it.

By default codes compare exactly with the lists as given; ``strict=True``
trims and lower-cases both sides and tightens the control rule to "a glucose
test and no abnormal lab of any kind".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtrail.functions.codes import T2DM, PhenotypeRules


def code_in(col: Column | str, codes: Iterable[str], strict: bool = False) -> Column:
    """Exact membership; with ``strict`` both sides are trimmed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    if strict:
        return F.regexp_replace(c, r"^\s+|\s+$", "").isin(sorted({v.strip().lower() for v in codes}))
    return c.isin(list(dict.fromkeys(codes)))


def filter_by_codes(df: DataFrame, col: str, codes: DataFrame | Iterable[str]) -> DataFrame:
    """Rows whose ``col`` is an exact member of a code set (list or one-column table)."""
    if isinstance(codes, DataFrame):
        code_col = codes.columns[0]
        keys = codes.select(F.col(code_col).alias("_code")).distinct()
        return df.join(keys, F.col(col) == F.col("_code"), "left_semi")
    return df.filter(code_in(col, codes))


def abnormal_lab(test_name: Column | str, value: Column | str,
                 thresholds: Iterable[tuple[str, float]] = T2DM.abnormal_thresholds) -> Column:
    """True when the value is at or above its test's threshold; false otherwise and for nulls."""
    name = F.col(test_name) if isinstance(test_name, str) else test_name
    v = F.col(value) if isinstance(value, str) else value
    cond = F.lit(False)
    for test, limit in thresholds:
        cond = cond | ((name == F.lit(test)) & (v >= F.lit(limit)))
    return F.coalesce(cond, F.lit(False))


def flag_abnormal_labs(labs: DataFrame, thresholds: Iterable[tuple[str, float]] = T2DM.abnormal_thresholds) -> DataFrame:
    """Lab rows with ``abnormal``."""
    return labs.withColumn("abnormal", abnormal_lab("test_name", "value", tuple(thresholds)))


def diagnosis_features(dx: DataFrame, codes: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Diagnosis rows per patient and code, as double; null codes skipped."""
    rows = dx.filter(F.col("code").isNotNull())
    if codes is not None:
        rows = filter_by_codes(rows, "code", codes)
    return rows.groupBy("patient_id", "code").agg(F.count(F.lit(1)).cast("double").alias("value"))


def medication_features(meds: DataFrame, codes: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Orders per patient and medicine, as double; orders without a time count."""
    rows = meds.filter(F.col("medicine").isNotNull())
    if codes is not None:
        rows = filter_by_codes(rows, "medicine", codes)
    return rows.groupBy("patient_id", "medicine").agg(F.count(F.lit(1)).cast("double").alias("value"))


def lab_features(labs: DataFrame, codes: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Mean value per patient and test; rows without a value skipped."""
    rows = labs.filter(F.col("value").isNotNull() & F.col("test_name").isNotNull())
    if codes is not None:
        rows = filter_by_codes(rows, "test_name", codes)
    return rows.groupBy("patient_id", "test_name").agg(F.avg("value").alias("value"))


def first_order_precedence(meds: DataFrame, first: Iterable[str] = T2DM.type1_drugs,
                           second: Iterable[str] = T2DM.type2_drugs, strict: bool = False) -> DataFrame:
    """Per patient: first order time of each drug set, and whether the second came strictly first."""
    a, b = code_in("medicine", first, strict), code_in("medicine", second, strict)
    return (meds.groupBy("patient_id").agg(
        F.min(F.when(a, F.col("order_time"))).alias("first_type1"),
        F.min(F.when(b, F.col("order_time"))).alias("first_type2"))
        .withColumn("type2_first", F.col("first_type2") < F.col("first_type1")))


def phenotype_flags(meds: DataFrame, labs: DataFrame, dx: DataFrame, rules: PhenotypeRules = T2DM,
                    strict: bool = False) -> DataFrame:
    """One row per population patient with every flag the rules need."""
    def any_of(cond: Column) -> Column:
        return F.coalesce(F.bool_or(F.coalesce(cond, F.lit(False))), F.lit(False))

    dx_flags = dx.groupBy("patient_id").agg(
        any_of(code_in("code", rules.type1_diagnoses, strict)).alias("type1_dx"),
        any_of(code_in("code", rules.type2_diagnoses, strict)).alias("type2_dx"),
        any_of(code_in("code", rules.related_diagnoses, strict)).alias("related_dx"))
    t1, t2 = code_in("medicine", rules.type1_drugs, strict), code_in("medicine", rules.type2_drugs, strict)
    med_flags = meds.groupBy("patient_id").agg(
        any_of(t1).alias("type1_drug"), any_of(t2).alias("type2_drug"),
        F.min(F.when(t1, F.col("order_time"))).alias("first_type1"),
        F.min(F.when(t2, F.col("order_time"))).alias("first_type2"))
    glucose = F.col("test_name").contains(rules.glucose_marker)
    abnormal = abnormal_lab("test_name", "value", rules.abnormal_thresholds)
    lab_flags = labs.groupBy("patient_id").agg(
        any_of(glucose & ~abnormal).alias("normal_glucose"),
        any_of(glucose).alias("glucose_test"),
        any_of(abnormal).alias("abnormal_lab"))
    flags = dx_flags.join(med_flags, "patient_id", "left").join(lab_flags, "patient_id", "left")
    for name in ("type1_drug", "type2_drug", "normal_glucose", "glucose_test", "abnormal_lab"):
        flags = flags.withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    type2_first = F.coalesce(F.col("first_type2") < F.col("first_type1"), F.lit(False))
    is_case = ~F.col("type1_dx") & F.col("type2_dx") & (~F.col("type1_drug") | ~F.col("type2_drug") | type2_first)
    branch = (F.when(~F.col("type1_drug"), F.lit("a")).when(~F.col("type2_drug"), F.lit("b"))
              .when(type2_first, F.lit("c")))
    if strict:
        control = F.col("glucose_test") & ~F.col("abnormal_lab") & ~F.col("related_dx")
    else:
        control = F.col("normal_glucose") & ~F.col("related_dx")
    return (flags.withColumn("is_case", is_case)
            .withColumn("branch", F.when(is_case, branch))
            .withColumn("is_control", ~is_case & control))


def phenotype_labels(meds: DataFrame, labs: DataFrame, dx: DataFrame, rules: PhenotypeRules = T2DM,
                     strict: bool = False) -> DataFrame:
    """(patient_id, phenotype): 1 case, 2 control, 3 other."""
    flags = phenotype_flags(meds, labs, dx, rules, strict)
    return flags.select("patient_id", F.when(F.col("is_case"), 1).when(F.col("is_control"), 2)
                        .otherwise(3).cast("int").alias("phenotype"))


def phenotype_cases(meds: DataFrame, labs: DataFrame, dx: DataFrame, rules: PhenotypeRules = T2DM,
                    strict: bool = False) -> DataFrame:
    """(patient_id, branch) for case patients; branch 'a', 'b' or 'c' names the rule that admits them."""
    return phenotype_flags(meds, labs, dx, rules, strict).filter("is_case").select("patient_id", "branch")


def phenotype_controls(meds: DataFrame, labs: DataFrame, dx: DataFrame, rules: PhenotypeRules = T2DM,
                       strict: bool = False) -> DataFrame:
    """Control patients."""
    return phenotype_flags(meds, labs, dx, rules, strict).filter("is_control").select("patient_id")


def phenotype_counts(labels: DataFrame) -> DataFrame:
    """Patients per phenotype class."""
    return labels.groupBy("phenotype").agg(F.count(F.lit(1)).alias("patients"))


def distinct_patients(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Distinct patients with a (matching) row."""
    rows = df if predicate is None else df.filter(predicate)
    return rows.select("patient_id").distinct()


def cohort_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """Patients in ``a`` and not in ``b``, each once."""
    return a.select("patient_id").distinct().join(b.select("patient_id"), "patient_id", "left_anti")


def cohort_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Patients in both ``a`` and ``b``, each once."""
    return a.select("patient_id").distinct().join(b.select("patient_id"), "patient_id", "left_semi")
