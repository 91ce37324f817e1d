"""Cohorts, outcomes, index dates and the observation window.

Outcome tables may hold several rows per patient; every operator first
reduces them to one row per patient (earliest death date), so joins never
multiply events. All joins are equi-joins on ``patient_id``; Spark picks the
strategy from sizes and AQE splits a skewed patient across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.functions.expressions import CATEGORIES, category_of

EVENT_COLUMNS = ["patient_id", "event_id", "event_description", "event_date", "value"]


def normalize_events(raw: DataFrame) -> DataFrame:
    """Keep patient, code, date and value; text dates in ``yyyy-MM-dd`` become dates.

    Unreadable dates and values become null; the row is kept.
    """
    date = F.col("event_date")
    if raw.schema["event_date"].dataType.typeName() == "string":
        date = F.try_to_date(date, "yyyy-MM-dd")
    return raw.select(F.col("patient_id"), F.col("event_id"), date.alias("event_date"),
                      F.col("value").try_cast("double").alias("value"))


def outcomes(mortality: DataFrame) -> DataFrame:
    """One row per deceased patient: (patient_id, death_date) with the earliest date."""
    return mortality.groupBy("patient_id").agg(F.min("death_date").alias("death_date"))


def deceased_events(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Events of patients in the outcome table, each event once."""
    return events.join(mortality.select("patient_id"), "patient_id", "left_semi")


def alive_events(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Events of patients absent from the outcome table."""
    return events.join(mortality.select("patient_id"), "patient_id", "left_anti")


def tag_outcomes(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Each event with the patient's death date (or null) and a 0/1 label."""
    return (events.join(outcomes(mortality), "patient_id", "left")
            .select("patient_id", "event_id", "event_date", "value", "death_date",
                    F.col("death_date").isNotNull().cast("int").alias("label")))


def index_dates(events: DataFrame, mortality: DataFrame, prediction_days: int = 30) -> DataFrame:
    """One prediction date per patient found in the events or the outcomes.

    Deceased: death date minus ``prediction_days``, even without events.
    Alive: the latest event date, counting events with missing values.
    """
    last = events.groupBy("patient_id").agg(F.max("event_date").alias("last_event"))
    both = last.join(outcomes(mortality), "patient_id", "full_outer")
    return both.select(
        "patient_id",
        F.coalesce(F.date_sub("death_date", prediction_days), F.col("last_event")).alias("index_date"),
        F.col("death_date").isNotNull().alias("deceased"),
    )


def days_to_index(events: DataFrame, mortality: DataFrame, prediction_days: int = 30) -> DataFrame:
    """Events with label, index date and index date minus event date in days."""
    idx = index_dates(events, mortality, prediction_days)
    return (events.join(idx, "patient_id", "inner")
            .select("patient_id", "event_id", "event_date", "value", "index_date",
                    F.col("deceased").cast("int").alias("label"),
                    F.datediff("index_date", "event_date").alias("days_to_index")))


def observation_window(events: DataFrame, mortality: DataFrame, days: int = 2000,
                       prediction_days: int = 30) -> DataFrame:
    """Events with 0 <= index date - event date <= ``days``, both ends inclusive.

    Missing values are kept here; index dates are computed from all events
    before any value filter.
    """
    return (days_to_index(events, mortality, prediction_days)
            .filter(F.col("days_to_index").between(0, days)))


def patient_labels(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """One 0/1 label per patient with events."""
    pats = events.select("patient_id").distinct()
    dead = mortality.select("patient_id").distinct().withColumn("label", F.lit(1))
    return pats.join(dead, "patient_id", "left").select(
        "patient_id", F.coalesce("label", F.lit(0)).cast("int").alias("label"))


def categorize_events(events: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Events tagged with their code category; optionally only given categories."""
    tagged = events.withColumn("category", category_of("event_id"))
    if categories is not None:
        unknown = set(categories) - set(CATEGORIES)
        if unknown:
            raise ValueError(f"unknown categories: {sorted(unknown)}")
        tagged = tagged.filter(F.col("category").isin(list(categories)))
    return tagged


def drop_missing_values(events: DataFrame) -> DataFrame:
    """Events whose value is neither null nor NaN."""
    return events.filter(F.col("value").isNotNull() & ~F.isnan("value"))
