"""Survival after a first diagnosis, by the product-limit (Kaplan-Meier) estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medtrail.operators.cohorts import outcomes

SPAN_DAYS = 512


def follow_up(events: DataFrame, mortality: DataFrame, prefix: str = "DIAG") -> DataFrame:
    """(patient_id, event_id, days, died): from the first event of a code to death or the last event.

    Repeated rows and missing values make no difference. Patients who died before the
    first event of a code are left out for that code.
    """
    first = (events.where(F.col("event_id").startswith(prefix)).groupBy("patient_id", "event_id")
             .agg(F.min("event_date").alias("first")))
    last = events.groupBy("patient_id").agg(F.max("event_date").alias("last")).join(outcomes(mortality), "patient_id", "left")
    days = F.datediff(F.coalesce("death_date", "last"), "first")
    return (first.join(last, "patient_id").select("patient_id", "event_id", days.alias("days"), F.col("death_date").isNotNull().alias("died"))
            .where("days >= 0"))


def survival_curves(followed: DataFrame, code: str = "event_id") -> DataFrame:
    """(code, days, at_risk, deaths, survival), one row for each day on which somebody died.

    Patients are first counted per code and day. Running sums and products are then taken
    inside spans of ``SPAN_DAYS`` days and joined by one number a span, so a common code is
    spread over as many tasks as it has spans.
    """
    daily = (followed.groupBy(code, "days").agg(F.count("*").alias("leaving"), F.count_if("died").alias("deaths"))
             .withColumn("span", F.floor(F.col("days") / SPAN_DAYS)))
    spans = Window.partitionBy(code).orderBy("span")
    later = daily.groupBy(code, "span").agg(F.sum("leaving").alias("leaving")).select(
        code, "span", F.coalesce(F.sum("leaving").over(spans.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("later"))
    inside = Window.partitionBy(code, "span").orderBy("days")
    onwards = F.sum("leaving").over(inside.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = (daily.withColumn("onwards", onwards).where("deaths > 0").join(later, [code, "span"])
             .withColumn("at_risk", F.col("onwards") + F.col("later")).withColumn("step", 1 - F.col("deaths") / F.col("at_risk")))
    before = steps.groupBy(code, "span").agg(F.product("step").alias("step")).select(
        code, "span", F.coalesce(F.product("step").over(spans.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("before"))
    so_far = F.product("step").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (steps.withColumn("so_far", so_far).join(before, [code, "span"])
            .select(code, "days", "at_risk", "deaths", (F.col("before") * F.col("so_far")).alias("survival")))
