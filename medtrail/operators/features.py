"""Long-form feature tuples: aggregation, vocabulary, encoding, scaling, rows.

Features travel as ``(patient_id, feature, value)`` rows until a learner needs
a vector. Aggregations are keyed by (patient, code) with map-side partials;
per-feature maxima are one partial aggregate per code, so a code that holds a
large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.operators.cohorts import drop_missing_values, observation_window, patient_labels
from medtrail.operators.ordering import positions


def windowed_values(events: DataFrame, mortality: DataFrame, days: int = 2000) -> DataFrame:
    """Events inside the observation window that carry a value."""
    return drop_missing_values(observation_window(events, mortality, days))


def event_value_summary(events: DataFrame) -> DataFrame:
    """Sum, mean, count, min and max of values per patient and code."""
    return events.groupBy("patient_id", "event_id").agg(
        F.sum("value").alias("value_sum"),
        F.avg("value").alias("value_mean"),
        F.count("value").alias("value_count"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
    )


def count_features(events: DataFrame) -> DataFrame:
    """Number of rows with a value per patient and code, as double."""
    return (drop_missing_values(events).groupBy("patient_id", "event_id")
            .agg(F.count(F.lit(1)).cast("double").alias("value")))


def mixed_features(events: DataFrame, lab_prefix: str = "LAB") -> DataFrame:
    """Count of rows for lab codes, sum of values for every other code."""
    is_lab = F.col("event_id").startswith(lab_prefix)
    return (drop_missing_values(events).groupBy("patient_id", "event_id")
            .agg(F.sum(F.when(is_lab, F.lit(1.0)).otherwise(F.col("value"))).alias("value")))


def sum_features(events: DataFrame) -> DataFrame:
    """Sum of values per patient and code, labs included."""
    return (drop_missing_values(events).groupBy("patient_id", "event_id")
            .agg(F.sum("value").alias("value")))


def feature_maxima(tuples: DataFrame, feature: str = "event_id") -> DataFrame:
    """The largest value of each feature over all patients: (feature, max_value)."""
    return tuples.groupBy(feature).agg(F.max("value").alias("max_value"))


def max_normalize(tuples: DataFrame, maxima: DataFrame | None = None, feature: str = "event_id") -> DataFrame:
    """Divide each value by its feature's maximum.

    ``maxima`` (feature, max_value) may come from a training run; features it
    lacks, and features whose maximum is 0, get 0 rather than an error.
    """
    m = feature_maxima(tuples, feature) if maxima is None else maxima
    joined = tuples.join(m.select(feature, "max_value"), feature, "left")
    scaled = F.coalesce(F.try_divide(F.col("value"), F.col("max_value")), F.lit(0.0))
    return joined.select(*[c for c in tuples.columns if c != "value"],
                         F.when(F.col("max_value") == 0, F.lit(0.0)).otherwise(scaled).alias("value"))


def build_vocabulary(tuples: DataFrame, feature: str = "event_id") -> DataFrame:
    """Distinct feature names numbered from 0 in byte order: (feature_id, feature)."""
    names = tuples.select(F.col(feature).alias("feature")).distinct()
    ranked = positions(names, [F.col("feature").asc()], name="feature_id")
    return ranked.select(F.col("feature_id").cast("int"), "feature")


def encode_features(tuples: DataFrame, vocabulary: DataFrame, feature: str = "event_id") -> DataFrame:
    """Replace names by ids; names missing from the vocabulary drop out."""
    vocab = vocabulary.select(F.col("feature").alias(feature), F.col("feature_id").cast("int"))
    return tuples.join(vocab, feature, "inner").select("patient_id", "feature_id", "value")


def sparse_rows(encoded: DataFrame) -> DataFrame:
    """One row per patient: (feature_id, value) pairs in ascending id order."""
    return encoded.groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("feature_id").cast("int").alias("feature_id"),
                                             F.col("value").cast("double").alias("value"))))
        .alias("features"))


def labelled_samples(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Sparse rows with the patient's 0/1 label; patients without a row drop out."""
    return rows.join(labels.select("patient_id", "label"), "patient_id", "inner").select(
        "patient_id", F.col("label").cast("int"), "features")


def union_features(**tables: DataFrame) -> DataFrame:
    """Bag union of (patient_id, name, value) tables; names get a 'domain:' prefix.

    Keyword names are the domains, for example
    ``union_features(diagnostic=dx, medication=med, lab=lab)``.
    """
    parts = []
    for domain, df in tables.items():
        name_col = [c for c in df.columns if c not in ("patient_id", "value")][0]
        parts.append(df.select("patient_id",
                               F.concat(F.lit(f"{domain}:"), F.col(name_col)).alias("feature"),
                               F.col("value").cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_samples(events: DataFrame, mortality: DataFrame, days: int = 2000) -> dict[str, DataFrame]:
    """Windowed count features → vocabulary → normalised, encoded rows → samples.

    Returns the intermediate tables by name so a job can store each one. The
    counts feed the vocabulary, the maxima and the rows, so they are persisted
    once (memory and disk): one scan, window join and aggregation of the
    events instead of one per use. They are per (patient, code), far smaller
    than the events.
    """
    counts = count_features(observation_window(events, mortality, days)).persist(StorageLevel.MEMORY_AND_DISK)
    vocabulary = build_vocabulary(counts)
    normalised = encode_features(max_normalize(counts), vocabulary)
    samples = labelled_samples(sparse_rows(normalised), patient_labels(events, mortality))
    return {"counts": counts, "vocabulary": vocabulary, "normalised": normalised, "samples": samples}


def mixed_samples(events: DataFrame, mortality: DataFrame, feature_map: DataFrame,
                  days: int = 2000, maxima: DataFrame | None = None) -> dict[str, DataFrame]:
    """Windowed mixed aggregates → supplied ids → normalised rows → samples.

    The aggregates feed both the maxima and the rows, so they are persisted once.
    """
    windowed = observation_window(events, mortality, days)
    aggregated = encode_features(mixed_features(windowed), feature_map).persist(StorageLevel.MEMORY_AND_DISK)
    m = feature_maxima(aggregated, "feature_id") if maxima is None else maxima
    normalised = max_normalize(aggregated, m, "feature_id")
    samples = labelled_samples(sparse_rows(normalised), patient_labels(events, mortality))
    return {"windowed": windowed, "aggregated": aggregated, "maxima": m,
            "normalised": normalised, "samples": samples}
