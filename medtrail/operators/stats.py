"""Per-cohort statistics of patient records and the most frequent codes.

Each statistic is two aggregation levels: per patient, then per cohort. The
patient level is hash-partitioned on ``patient_id`` with a map-side partial
aggregate, so a patient with a huge record costs one partial row per input
partition, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medtrail.functions.expressions import category_of
from medtrail.operators.cohorts import outcomes

MEASURES = ("event_count", "encounter_count", "record_length")


def _cohort_of(events: DataFrame, mortality: DataFrame) -> DataFrame:
    dead = outcomes(mortality).select("patient_id", F.lit("deceased").alias("cohort"))
    return events.join(dead, "patient_id", "left").withColumn(
        "cohort", F.coalesce("cohort", F.lit("alive")))


def patient_measures(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """(patient_id, cohort, event_count, encounter_count, record_length)."""
    per_patient = events.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("event_date").alias("encounter_count"),
        F.datediff(F.max("event_date"), F.min("event_date")).cast("long").alias("record_length"),
    )
    return _cohort_of(per_patient, mortality)


def cohort_report(events: DataFrame, mortality: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """min, max and mean of each patient measure per cohort, one row per (cohort, measure)."""
    per_patient = patient_measures(events, mortality)
    long = per_patient.unpivot(["patient_id", "cohort"], list(measures), "measure", "v")
    return (long.groupBy("cohort", "measure").agg(
        F.count(F.lit(1)).alias("patients"),
        F.min("v").cast("long").alias("min_value"),
        F.max("v").cast("long").alias("max_value"),
        F.avg("v").alias("mean_value"),
    ))


def event_count_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Events per patient: min, max, mean per cohort."""
    return cohort_report(events, mortality, ("event_count",))


def encounter_count_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Distinct event dates per patient: min, max, mean per cohort."""
    return cohort_report(events, mortality, ("encounter_count",))


def record_length_stats(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Days from first to last event per patient: min, max, mean per cohort."""
    return cohort_report(events, mortality, ("record_length",))


def top_codes(events: DataFrame, mortality: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent codes per cohort and category.

    Counts every row, ties broken by code in byte order. The counts are a
    partial aggregate per (cohort, code); the rank is a window per
    (cohort, category) over distinct codes only, which Spark limits per group
    before sorting.
    """
    tagged = _cohort_of(events.select("patient_id", "event_id"), mortality)
    counts = (tagged.groupBy("cohort", "event_id").agg(F.count(F.lit(1)).alias("event_count"))
              .withColumn("category", category_of("event_id"))
              .filter(F.col("category").isNotNull()))
    w = Window.partitionBy("cohort", "category").orderBy(F.desc("event_count"), F.asc("event_id"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("cohort", "category", F.col("rank").cast("int"), "event_id", "event_count"))
