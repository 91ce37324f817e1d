"""What a mortality model says about each event code, from a fit that is proven close to its optimum."""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.operators.classify import feature_width
from medtrail.operators.vectors import fit_input, sparse_to_vector

LOSS = "greatest(m, 0D) - label * m + log1p(exp(-abs(m)))"


def optimal_weights(samples: DataFrame, gap: float = 1e-4) -> tuple[DataFrame, float] | None:
    """(feature_id, weight) and the intercept that minimise log loss plus half the squared weights.

    The objective is at most ``gap`` (relative) above its minimum: with the best intercept for
    its weights, it exceeds the minimum by no more than half the squared gradient. The
    solver's tolerance is lowered until this bound is small enough. None if only one label occurs.
    """
    width = feature_width(samples)
    rows, n = fit_input(samples.select(F.col("label").cast("double").alias("label"), "features",
                                       sparse_to_vector("features", width).alias("vector")))
    if rows.select("label").distinct().count() < 2:
        rows.unpersist()
        return None
    for tolerance in (1e-7, 1e-9, 1e-11):
        model = LogisticRegression(featuresCol="vector", regParam=1.0 / n, standardization=False, maxIter=2000, tol=tolerance).fit(rows)
        scored = model.transform(rows).select("label", "features", vector_to_array("rawPrediction")[1].alias("margin")).cache()
        shift = 0.0
        for _ in range(20):  # Newton's steps for the intercept
            p = 1 / (1 + F.exp(-(F.col("margin") + shift)))
            slope, bend = scored.agg(F.sum(p - F.col("label")), F.sum(p * (1 - p))).first()
            if abs(slope) < 1e-9 * n:
                break
            shift -= slope / bend
        weights = samples.sparkSession.createDataFrame(list(enumerate(model.coefficients.toArray().tolist())), "feature_id int, weight double")
        moved = scored.withColumn("m", F.col("margin") + shift)
        error = 1 / (1 + F.exp(-F.col("m"))) - F.col("label")
        pulls = (moved.select(error.alias("error"), F.explode("features").alias("x")).groupBy(F.col("x.feature_id").alias("feature_id"))
                 .agg(F.sum(F.col("error") * F.col("x.value")).alias("pull")))
        slack = weights.join(pulls, "feature_id", "left").agg(
            F.sum((F.col("weight") + F.coalesce("pull", F.lit(0.0))) ** 2) / 2).first()[0]
        objective = moved.agg(F.sum(F.expr(LOSS))).first()[0] + float(model.coefficients.dot(model.coefficients)) / 2
        scored.unpersist()
        if slack <= gap * (objective - slack):
            break
    else:
        warnings.warn(f"the objective may be {slack:.3g} above its minimum of {objective:.6g}", stacklevel=2)
    rows.unpersist()
    return weights, model.intercept + shift


def explain_model(samples: DataFrame, vocabulary: DataFrame, events: DataFrame) -> DataFrame:
    """One row per code of ``vocabulary``: its usual description, how many patients have it and its effect on the odds.

    The most frequent description counts, the first in byte order among equals. Weights,
    odds ratios and the intercept are null if only one label occurs.
    """
    described = events.where("event_description IS NOT NULL").groupBy("event_id", "event_description").agg(F.count("*").alias("n"))
    described = described.groupBy("event_id").agg(F.min(F.struct(-F.col("n"), "event_description"))["event_description"].alias("description"))
    patients = samples.select(F.explode("features.feature_id").alias("feature_id")).groupBy("feature_id").agg(F.count("*").alias("patients"))
    fitted = optimal_weights(samples)
    weights, intercept = fitted or (samples.sparkSession.createDataFrame([], "feature_id int, weight double"), None)
    return (vocabulary.select("feature_id", F.col("feature").alias("event_id")).join(patients, "feature_id", "left").join(weights, "feature_id", "left")
            .join(described, "event_id", "left")
            .select("event_id", "description", F.coalesce("patients", F.lit(0)).alias("patients"), "weight",
                    F.exp("weight").alias("odds_ratio"), F.lit(intercept).cast("double").alias("intercept")))
