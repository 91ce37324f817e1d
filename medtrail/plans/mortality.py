"""Jobs over the mortality tables: cohorts, statistics and feature construction.

Every job takes a session and the folder holding ``patient_events``,
``mortality`` (and ``feature_map`` where named) and returns a DataFrame. Jobs
that store results write them to ``out_dir`` (a new folder under the shared
working folder when omitted) and return what they wrote, read back, so the
caller never recomputes the plan.

The ``*_SQL`` constants state the same results as DuckDB SQL over the tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medtrail.operators import audit, cohorts, features, stats, survival
from medtrail.plans.common import output_dir, tables
from medtrail.sources.schemas import FEATURE_MAP_SCHEMA
from medtrail.sources.sinks import write_delimited, write_svmlight
from medtrail.sources.files import read_delimited

EVENT_TABLES = ("patient_events", "mortality")

# ---------------------------------------------------------------- shared SQL

_DEAD = "dead AS (SELECT patient_id, min(death_date) AS death_date FROM mortality GROUP BY patient_id)"
_LAST = "last_day AS (SELECT patient_id, max(event_date) AS last_event FROM patient_events GROUP BY patient_id)"
_INDEX = ("idx AS (SELECT coalesce(d.patient_id, l.patient_id) AS patient_id, "
          "coalesce(CAST(d.death_date - 30 AS DATE), l.last_event) AS index_date, "
          "d.patient_id IS NOT NULL AS deceased FROM last_day l FULL OUTER JOIN dead d ON l.patient_id = d.patient_id)")
_DAYS = ("days AS (SELECT e.patient_id, e.event_id, e.event_date, e.value, i.index_date, "
         "CAST(i.deceased AS INTEGER) AS label, CAST(i.index_date - e.event_date AS INTEGER) AS days_to_index "
         "FROM patient_events e JOIN idx i ON e.patient_id = i.patient_id)")
_WIN = "win AS (SELECT * FROM days WHERE days_to_index BETWEEN 0 AND 2000)"
_KEPT = "kept AS (SELECT * FROM win WHERE value IS NOT NULL AND NOT isnan(value))"
_COUNTS = ("counts AS (SELECT patient_id, event_id, CAST(count(*) AS DOUBLE) AS value "
           "FROM kept GROUP BY patient_id, event_id)")
_VOCAB = ("vocab AS (SELECT CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS feature_id, "
          "event_id AS feature FROM (SELECT DISTINCT event_id FROM counts) names)")
_NORM = ("norm AS (SELECT c.patient_id, c.event_id, CASE WHEN m.mx = 0 THEN 0.0 ELSE c.value / m.mx END AS value "
         "FROM counts c JOIN (SELECT event_id, max(value) AS mx FROM counts GROUP BY event_id) m "
         "ON c.event_id = m.event_id)")
_ENC = "enc AS (SELECT n.patient_id, v.feature_id, n.value FROM norm n JOIN vocab v ON n.event_id = v.feature)"
_LABELS = ("labels AS (SELECT DISTINCT patient_id, CASE WHEN patient_id IN (SELECT patient_id FROM mortality) "
           "THEN 1 ELSE 0 END AS label FROM patient_events)")
_SAMPLES = ("samples AS (SELECT e.patient_id, CAST(l.label AS INTEGER) AS label, "
            "list({'feature_id': e.feature_id, 'value': e.value} ORDER BY e.feature_id) AS features "
            "FROM enc e JOIN labels l ON e.patient_id = l.patient_id GROUP BY e.patient_id, l.label)")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_TO_DAYS = (_DEAD, _LAST, _INDEX, _DAYS)
_TO_COUNTS = _TO_DAYS + (_WIN, _KEPT, _COUNTS)
_TO_SAMPLES = _TO_COUNTS + (_VOCAB, _NORM, _ENC, _LABELS, _SAMPLES)

# ------------------------------------------------------------- cohort views

DECEASED_EVENTS_SQL = ("SELECT * FROM patient_events e "
                       "WHERE EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)")

ALIVE_EVENTS_SQL = ("SELECT * FROM patient_events e "
                    "WHERE NOT EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)")

TAG_OUTCOMES_SQL = _with(_DEAD) + (
    "SELECT e.patient_id, e.event_id, e.event_date, e.value, d.death_date, "
    "CASE WHEN d.death_date IS NULL THEN 0 ELSE 1 END AS label "
    "FROM patient_events e LEFT JOIN dead d ON e.patient_id = d.patient_id")

INDEX_DATES_SQL = _with(_DEAD, _LAST, _INDEX) + "SELECT patient_id, index_date, deceased FROM idx"

DAYS_TO_INDEX_SQL = _with(*_TO_DAYS) + "SELECT patient_id, event_id, value, label, days_to_index FROM days"

OBSERVATION_WINDOW_SQL = _with(*_TO_DAYS, _WIN) + "SELECT patient_id, event_id, event_date, value, index_date FROM win"

CATEGORIZE_EVENTS_SQL = (
    "SELECT patient_id, event_id, event_date, value, "
    "CASE WHEN event_id LIKE 'DIAG%' THEN 'DIAG' WHEN event_id LIKE 'DRUG%' THEN 'DRUG' "
    "WHEN event_id LIKE 'LAB%' THEN 'LAB' END AS category FROM patient_events")

DROP_MISSING_VALUES_SQL = "SELECT * FROM patient_events WHERE value IS NOT NULL AND NOT isnan(value)"

PATIENT_LABELS_SQL = _with(_LABELS) + "SELECT patient_id, CAST(label AS INTEGER) AS label FROM labels"

# ---------------------------------------------------------------- features

EVENT_VALUE_SUMMARY_SQL = _with(*_TO_DAYS, _WIN, _KEPT) + (
    "SELECT patient_id, event_id, sum(value) AS value_sum, avg(value) AS value_mean, "
    "CAST(count(*) AS BIGINT) AS value_count, min(value) AS value_min, max(value) AS value_max "
    "FROM kept GROUP BY patient_id, event_id")

COUNT_FEATURES_SQL = _with(*_TO_COUNTS) + "SELECT patient_id, event_id, value FROM counts"

MIXED_FEATURES_SQL = _with(*_TO_DAYS, _WIN, _KEPT) + (
    "SELECT patient_id, event_id, sum(CASE WHEN event_id LIKE 'LAB%' THEN 1.0 ELSE value END) AS value "
    "FROM kept GROUP BY patient_id, event_id")

SUM_FEATURES_SQL = _with(*_TO_DAYS, _WIN, _KEPT) + (
    "SELECT patient_id, event_id, sum(value) AS value FROM kept GROUP BY patient_id, event_id")

BUILD_VOCABULARY_SQL = _with(*_TO_COUNTS, _VOCAB) + "SELECT feature_id, feature FROM vocab"

ENCODE_FEATURES_SQL = _with(*_TO_COUNTS) + (
    "SELECT c.patient_id, f.feature_id, c.value FROM counts c JOIN feature_map f ON c.event_id = f.feature")

MAX_NORMALIZE_SQL = _with(*_TO_COUNTS, _NORM) + "SELECT patient_id, event_id, value FROM norm"

SPARSE_ROWS_SQL = _with(*_TO_COUNTS, _VOCAB, _NORM, _ENC) + (
    "SELECT patient_id, list({'feature_id': feature_id, 'value': value} ORDER BY feature_id) AS features "
    "FROM enc GROUP BY patient_id")

MORTALITY_COUNT_SAMPLES_SQL = _with(*_TO_SAMPLES) + "SELECT patient_id, label, features FROM samples"

WRITE_SVMLIGHT_SAMPLES_SQL = _with(*_TO_COUNTS, _VOCAB, _NORM, _ENC, _LABELS) + (
    "SELECT e.patient_id, CAST(l.label AS VARCHAR) || string_agg(' ' || CAST(e.feature_id AS VARCHAR) || ':' "
    "|| printf('%.6f', floor(e.value * 1000000.0 + 0.5) / 1000000.0), '' ORDER BY e.feature_id) AS line "
    "FROM enc e JOIN labels l ON e.patient_id = l.patient_id GROUP BY e.patient_id, l.label")

_MIXED = ("mixed AS (SELECT patient_id, event_id, sum(CASE WHEN event_id LIKE 'LAB%' THEN 1.0 ELSE value END) "
          "AS value FROM kept GROUP BY patient_id, event_id)")
_MAPPED = ("mapped AS (SELECT m.patient_id, f.feature_id, m.value FROM mixed m "
           "JOIN feature_map f ON m.event_id = f.feature)")
_MNORM = ("mnorm AS (SELECT a.patient_id, a.feature_id, CASE WHEN x.mx = 0 THEN 0.0 ELSE a.value / x.mx END "
          "AS value FROM mapped a JOIN (SELECT feature_id, max(value) AS mx FROM mapped GROUP BY feature_id) x "
          "ON a.feature_id = x.feature_id)")

MORTALITY_MIXED_SAMPLES_SQL = _with(*_TO_DAYS, _WIN, _KEPT, _MIXED, _MAPPED, _MNORM, _LABELS) + (
    "SELECT n.patient_id, CAST(l.label AS INTEGER) AS label, "
    "list({'feature_id': n.feature_id, 'value': n.value} ORDER BY n.feature_id) AS features "
    "FROM mnorm n JOIN labels l ON n.patient_id = l.patient_id GROUP BY n.patient_id, l.label")

# -------------------------------------------------------------- statistics

COHORT_EVENT_STATISTICS_SQL = """
WITH per AS (
  SELECT patient_id, count(*) AS event_count, count(DISTINCT event_date) AS encounter_count,
         datediff('day', min(event_date), max(event_date)) AS record_length
  FROM patient_events GROUP BY patient_id),
tagged AS (
  SELECT p.*, CASE WHEN p.patient_id IN (SELECT patient_id FROM mortality) THEN 'deceased' ELSE 'alive' END AS cohort
  FROM per p),
long AS (
  SELECT cohort, 'event_count' AS measure, event_count AS v FROM tagged
  UNION ALL SELECT cohort, 'encounter_count', encounter_count FROM tagged
  UNION ALL SELECT cohort, 'record_length', record_length FROM tagged)
SELECT cohort, measure, CAST(count(*) AS BIGINT) AS patients, CAST(min(v) AS BIGINT) AS min_value,
       CAST(max(v) AS BIGINT) AS max_value, avg(v) AS mean_value
FROM long GROUP BY cohort, measure
"""

TOP_EVENT_CODES_SQL = """
WITH c AS (
  SELECT CASE WHEN patient_id IN (SELECT patient_id FROM mortality) THEN 'deceased' ELSE 'alive' END AS cohort,
         event_id
  FROM patient_events),
g AS (
  SELECT cohort, event_id,
         CASE WHEN event_id LIKE 'DIAG%' THEN 'DIAG' WHEN event_id LIKE 'DRUG%' THEN 'DRUG'
              WHEN event_id LIKE 'LAB%' THEN 'LAB' END AS category,
         count(*) AS event_count
  FROM c GROUP BY cohort, event_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, category ORDER BY event_count DESC, event_id ASC) AS rnk
  FROM g WHERE category IS NOT NULL)
SELECT cohort, category, CAST(rnk AS INTEGER) AS rank, event_id, CAST(event_count AS BIGINT) AS event_count
FROM r WHERE rnk <= 5
"""


# ------------------------------------------------------------------- jobs

def _events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events, mortality = tables(spark, data_dir, *EVENT_TABLES)
    return events, mortality


def deceased_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of deceased patients, never multiplied by repeated outcome rows."""
    events, mortality = _events(spark, data_dir)
    return cohorts.deceased_events(events, mortality)


def alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of patients without an outcome row."""
    events, mortality = _events(spark, data_dir)
    return cohorts.alive_events(events, mortality)


def tag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with death date and 0/1 label."""
    events, mortality = _events(spark, data_dir)
    return cohorts.tag_outcomes(events, mortality)


def index_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prediction dates per patient, stored as CSV with a header and read back."""
    events, mortality = _events(spark, data_dir)
    path = output_dir(spark, out_dir, "index_dates") + "/index_dates"
    write_delimited(cohorts.index_dates(events, mortality), path, header=True, order_by=["patient_id"])
    schema = T.StructType([T.StructField("patient_id", T.LongType()), T.StructField("index_date", T.DateType()),
                           T.StructField("deceased", T.BooleanType())])
    return read_delimited(spark, path, schema, header=True)


def days_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with label and days from event to index date."""
    events, mortality = _events(spark, data_dir)
    return cohorts.days_to_index(events, mortality).select(
        "patient_id", "event_id", "value", "label", "days_to_index")


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events within the 2000 days up to the index date."""
    events, mortality = _events(spark, data_dir)
    return cohorts.observation_window(events, mortality).select(
        "patient_id", "event_id", "event_date", "value", "index_date")


def categorize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events tagged DIAG, DRUG or LAB by prefix."""
    events = tables(spark, data_dir, "patient_events")[0]
    return cohorts.categorize_events(events).select("patient_id", "event_id", "event_date", "value", "category")


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a value."""
    events = tables(spark, data_dir, "patient_events")[0]
    return cohorts.drop_missing_values(events)


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 label per patient with events."""
    events, mortality = _events(spark, data_dir)
    return cohorts.patient_labels(events, mortality)


def event_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value statistics per patient and code inside the observation window."""
    events, mortality = _events(spark, data_dir)
    return features.event_value_summary(features.windowed_values(events, mortality))


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed non-missing occurrences per patient and code."""
    events, mortality = _events(spark, data_dir)
    return features.count_features(cohorts.observation_window(events, mortality))


def mixed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed lab counts and other sums per patient and code."""
    events, mortality = _events(spark, data_dir)
    return features.mixed_features(cohorts.observation_window(events, mortality))


def sum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed value sums per patient and code."""
    events, mortality = _events(spark, data_dir)
    return features.sum_features(cohorts.observation_window(events, mortality))


def build_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Byte-ordered vocabulary of windowed codes, stored as CSV and read back."""
    events, mortality = _events(spark, data_dir)
    counts = features.count_features(cohorts.observation_window(events, mortality))
    path = output_dir(spark, out_dir, "vocabulary") + "/vocabulary"
    write_delimited(features.build_vocabulary(counts), path, header=True, order_by=["feature_id"])
    return read_delimited(spark, path, FEATURE_MAP_SCHEMA, header=True)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features with ids from the supplied feature map."""
    events, mortality, feature_map = tables(spark, data_dir, "patient_events", "mortality", "feature_map")
    counts = features.count_features(cohorts.observation_window(events, mortality))
    return features.encode_features(counts, feature_map)


def max_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features divided by each code's maximum."""
    events, mortality = _events(spark, data_dir)
    counts = features.count_features(cohorts.observation_window(events, mortality))
    return features.max_normalize(counts)


def sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised count features as one sparse row per patient."""
    events, mortality = _events(spark, data_dir)
    built = features.count_samples(events, mortality)
    return features.sparse_rows(built["normalised"])


def cohort_event_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count, encounter count and record length per cohort."""
    events, mortality = _events(spark, data_dir)
    return stats.cohort_report(events, mortality)


def top_event_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent codes per cohort and category."""
    events, mortality = _events(spark, data_dir)
    return stats.top_codes(events, mortality, 5)


def count_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled normalised count samples, computed without storing anything."""
    events, mortality = _events(spark, data_dir)
    return features.count_samples(events, mortality)["samples"]


def write_svmlight_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           precision: int = 6) -> DataFrame:
    """Count samples as SVMLight lines, stored as text in patient order."""
    from medtrail.sources.sinks import format_svmlight
    samples = count_samples(spark, data_dir)
    base = output_dir(spark, out_dir, "svmlight")
    lines = format_svmlight(samples, precision)
    lines.write.mode("errorifexists").parquet(base + "/lines")
    stored = spark.read.parquet(base + "/lines")
    stored.orderBy("patient_id").select("line").write.mode("errorifexists").text(base + "/samples")
    return stored


def mortality_count_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            test: float = 0.2, seed: int = 7) -> DataFrame:
    """Whole count-feature job, storing every stage.

    Writes index dates, the vocabulary (feature_id, event_id), the normalised
    tuples, the samples (Parquet) and SVMLight train and test folders split by
    a seeded per-patient draw. Returns the stored samples.
    """
    from medtrail.operators.sampling import train_test_split
    events, mortality = _events(spark, data_dir)
    base = output_dir(spark, out_dir, "mortality_count_samples")
    built = features.count_samples(events, mortality)
    write_delimited(cohorts.index_dates(events, mortality), base + "/index_dates", header=True)
    write_delimited(built["vocabulary"].select("feature_id", F.col("feature").alias("event_id")),
                    base + "/vocabulary", header=True, order_by=["feature_id"])
    vocabulary = read_delimited(spark, base + "/vocabulary", FEATURE_MAP_SCHEMA, header=True)
    normalised = features.encode_features(features.max_normalize(built["counts"]), vocabulary)
    normalised.write.mode("errorifexists").parquet(base + "/normalised")
    rows = features.sparse_rows(spark.read.parquet(base + "/normalised"))
    samples = features.labelled_samples(rows, cohorts.patient_labels(events, mortality))
    samples.write.mode("errorifexists").parquet(base + "/samples")
    stored = spark.read.parquet(base + "/samples")
    write_svmlight(stored, base + "/svmlight")
    split = train_test_split(stored, test, seed)
    for part in ("train", "test"):
        write_svmlight(split.filter(F.col("split") == part), f"{base}/{part}")
    return stored


def mortality_mixed_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            precision: int = 3) -> DataFrame:
    """Whole mixed-feature job with the supplied feature map, storing every stage.

    Writes index dates (header ``patient_id,indx_date``), the windowed events,
    the aggregated ``(patient_id, feature_id, feature_value)`` tuples and
    SVMLight samples in patient order. Returns the stored samples.
    """
    events, mortality, feature_map = tables(spark, data_dir, "patient_events", "mortality", "feature_map")
    base = output_dir(spark, out_dir, "mortality_mixed_samples")
    built = features.mixed_samples(events, mortality, feature_map)
    write_delimited(cohorts.index_dates(events, mortality).select("patient_id", F.col("index_date").alias("indx_date")),
                    base + "/index_dates", header=True)
    write_delimited(built["windowed"].select("patient_id", "event_id", "value"), base + "/windowed_events",
                    header=True)
    write_delimited(built["aggregated"].select("patient_id", "feature_id", F.col("value").alias("feature_value")),
                    base + "/aggregated_events", header=True)
    built["samples"].write.mode("errorifexists").parquet(base + "/samples")
    stored = spark.read.parquet(base + "/samples")
    write_svmlight(stored, base + "/svmlight", precision)
    return stored


SURVIVAL_BY_DIAGNOSIS_SQL = _with(_DEAD, _LAST) + """,
first_day AS (SELECT patient_id, event_id, min(event_date) AS start FROM patient_events
              WHERE starts_with(event_id, 'DIAG') GROUP BY patient_id, event_id),
followed AS (SELECT f.event_id, CAST(coalesce(d.death_date, l.last_event) - f.start AS INTEGER) AS days,
                    CAST(d.patient_id IS NOT NULL AS INTEGER) AS died
             FROM first_day f JOIN last_day l ON f.patient_id = l.patient_id LEFT JOIN dead d ON f.patient_id = d.patient_id),
daily AS (SELECT event_id, days, sum(died) AS deaths, sum(count(*)) OVER (PARTITION BY event_id ORDER BY days DESC) AS at_risk
          FROM followed WHERE days >= 0 GROUP BY event_id, days)
SELECT event_id, days, CAST(at_risk AS BIGINT) AS at_risk, CAST(deaths AS BIGINT) AS deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY event_id ORDER BY days) AS survival
FROM daily WHERE deaths > 0"""

EVENT_AUDIT_SQL = _with(_DEAD) + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY patient_id, event_id, event_description, event_date, value) AS copy
             FROM patient_events),
tested AS (SELECT e.patient_id,
                  NOT regexp_matches(e.event_id, '^(DIAG|DRUG|LAB)') AS unknown_category,
                  value IS NULL OR isnan(value) AS missing_value,
                  regexp_matches(e.event_id, '^(DIAG|DRUG)') AND value IS NOT NULL AND NOT isnan(value) AND value <> 1 AS unexpected_value,
                  coalesce(event_date > death_date, false) AS after_death,
                  e.event_id NOT IN (SELECT feature FROM feature_map) AS unmapped_code,
                  copy > 1 AS repeated_row
           FROM numbered e LEFT JOIN dead d ON e.patient_id = d.patient_id)
""" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {rule}) AS event_rows, "
    f"count(DISTINCT patient_id) FILTER (WHERE {rule}) AS patients, "
    f"coalesce(count(*) FILTER (WHERE {rule}) / nullif(count(*), 0), 0) AS share FROM tested" for rule in audit.RULES)


def survival_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How survival falls with the days since a patient's first diagnosis of each code."""
    return survival.survival_curves(survival.follow_up(*_events(spark, data_dir)))


def event_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and patients that break each rule on raw events. The offending events are written with their rules."""
    events, mortality, feature_map = tables(spark, data_dir, "patient_events", "mortality", "feature_map")
    base = output_dir(spark, out_dir, "event_audit")
    audit.offending_events(events, mortality, feature_map).write.mode("errorifexists").parquet(base + "/offending_events")
    return audit.audit_counts(spark.read.parquet(base + "/offending_events"), events.count())
