"""Rules that raw events should keep before anything is modelled on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.functions.expressions import category_of
from medtrail.operators.cohorts import EVENT_COLUMNS, outcomes

RULES = ("unknown_category", "missing_value", "unexpected_value", "after_death", "unmapped_code", "repeated_row")


def offending_events(events: DataFrame, mortality: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Every distinct event that breaks a rule, with ``copies`` (its rows) and ``rules`` (the names of those it breaks).

    Equal rows are counted first, nulls and NaN being equal to themselves. All rules
    are then tested in one pass over the distinct rows.
    """
    return _tested(events, mortality, feature_map).where(F.size("rules") > 0)


def _tested(events: DataFrame, mortality: DataFrame, feature_map: DataFrame) -> DataFrame:
    distinct = events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))
    mapped = feature_map.select(F.col("feature").alias("event_id"), F.lit(True).alias("mapped")).distinct()
    joined = distinct.join(outcomes(mortality), "patient_id", "left").join(mapped, "event_id", "left")
    category, value = category_of("event_id"), F.col("value")
    missing = value.isNull() | F.isnan(value)
    broken = {
        "unknown_category": category.isNull(),
        "missing_value": missing,
        "unexpected_value": category.isin("DIAG", "DRUG") & ~missing & (value != 1),
        "after_death": F.col("event_date") > F.col("death_date"),
        "unmapped_code": F.col("mapped").isNull(),
        "repeated_row": F.col("copies") > 1,
    }
    rules = F.array_compact(F.array(*[F.when(broken[name], F.lit(name)) for name in RULES]))
    return joined.select(*EVENT_COLUMNS, "copies", rules.alias("rules"))


def audit_counts(offending: DataFrame, total: int) -> DataFrame:
    """(rule, event_rows, patients, share) for each of :data:`RULES`, from :func:`offending_events` and the number of all rows.

    Of n equal rows, n - 1 count as repeated.
    """
    rows = F.when(F.col("rule") == "repeated_row", F.col("copies") - 1).otherwise(F.col("copies"))
    each = offending.select("patient_id", "copies", F.explode("rules").alias("rule"))
    by_patient = each.groupBy("rule", "patient_id").agg(F.sum(rows).alias("event_rows"))
    counted = by_patient.groupBy("rule").agg(F.sum("event_rows").alias("event_rows"), F.count("patient_id").alias("patients"))
    every = offending.sparkSession.createDataFrame([(name,) for name in RULES], "rule string")
    none = F.lit(0).cast("long")
    return every.join(counted, "rule", "left").select(
        "rule", F.coalesce("event_rows", none).alias("event_rows"), F.coalesce("patients", none).alias("patients"),
        (F.coalesce("event_rows", none) / F.lit(float(max(total, 1)))).alias("share"))
