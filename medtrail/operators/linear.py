"""Linear models on sparse rows: SGD training, scoring and ensembles.

SGD is sequential by nature. Rows are hashed into a given number of shards; each
shard streams in order through its own task, which holds only the weights, and the
shard weights are averaged (parameter mixing). One shard reproduces the plain
sequential pass. L2 decay is kept as one running scale factor, so a step
touches only the row's non-zero features.

Scoring sums inside each row: models of up to ``SMALL_MODEL`` weights are read once and go
whole to the tasks, so no features are shuffled. Larger ones are joined to the features on
``feature_id``; both ways give the same scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medtrail.functions.expressions import sigmoid, uniform_draw
from medtrail.session import checkpointed, python_workers_import

SMALL_MODEL = 2_000_000  # weights, about 40 MB


class SgdPass:
    """One in-order SGD pass over rows as they arrive; only the weights are held."""

    def __init__(self, eta: float, mu: float):
        self.eta, self.decay = eta, 1.0 - 2.0 * eta * mu
        self.scale, self.v, self.seen = 1.0, np.zeros(1024), np.zeros(1024, bool)

    def _reach(self, ids: np.ndarray) -> None:
        if len(ids) and (top := int(ids.max())) >= len(self.v):
            more = max(top + 1, 2 * len(self.v)) - len(self.v)
            self.v, self.seen = np.append(self.v, np.zeros(more)), np.append(self.seen, np.zeros(more, bool))

    def start(self, ids: np.ndarray, weights: np.ndarray) -> None:
        """Take over weights learned earlier."""
        self._reach(ids)
        self.v[ids], self.seen[ids] = weights / self.scale, True

    def probability(self, ids: np.ndarray, vals: np.ndarray) -> float:
        """The chance of label 1 by what has been learned so far."""
        self._reach(ids)
        z = self.scale * float(np.dot(self.v[ids], vals)) if len(ids) else 0.0
        return 1.0 / (1.0 + math.exp(-z)) if z >= 0 else math.exp(z) / (1.0 + math.exp(z))

    def step(self, ids: np.ndarray, vals: np.ndarray, y: float) -> float:
        """Learn from one row. Returns the probability it had before."""
        p = self.probability(ids, vals)
        self.scale *= self.decay
        if abs(self.scale) < 1e-150:
            self.v *= self.scale
            self.scale = 1.0
        if len(ids):
            np.add.at(self.v, ids, self.eta * (y - p) * vals / self.scale)
            self.seen[ids] = True
        return p

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        touched = np.flatnonzero(self.seen)
        return touched, self.v[touched] * self.scale


def sgd_logistic(samples: DataFrame, eta: float = 0.01, mu: float = 0.0, epochs: int = 1,
                 order_by: list[str] | None = None, key: str = "patient_id", n_shards: int = 1,
                 seed: int = 7, group_by: list[str] | None = None, start: DataFrame | None = None) -> DataFrame:
    """Logistic regression without intercept by SGD, from zero weights or from those of ``start``.

    ``samples`` has ``label`` (0/1), ``features`` (array of (feature_id,
    value)), ``key`` (the shard draw) and the ``order_by`` columns (the visit
    order inside a shard; defaults to ``key``). One shard is the plain
    sequential pass. More shards run side by side and their weights are averaged;
    their number is the caller's choice and never follows from the input.
    ``group_by`` trains one model per group, for example per ``model_id``.
    Returns ``(*group_by, feature_id, weight)`` for every feature that occurs in
    the group.
    """
    groups = list(group_by or [])
    order = list(order_by or [key])
    shard = F.floor(uniform_draw(f"shard-{seed}", key) * n_shards).cast("int") if n_shards > 1 else F.lit(0)
    prepared = samples.select(
        *groups, *order, shard.alias("_shard"), F.col("label").cast("double").alias("_y"),
        F.transform("features", lambda s: s["feature_id"]).alias("_ids"),
        F.transform("features", lambda s: s["value"]).alias("_vals"))
    prepared = prepared.withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    unit = [*groups, "_shard"]
    if start is not None:
        # Earlier weights reach every shard as rows without a label, ahead of its samples.
        known = start.select(*groups, "feature_id", "weight", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("_shard"))
        known = known.select(*groups, "_shard", F.array("feature_id").alias("_ids"), F.array("weight").alias("_vals"), F.lit(0).alias("_epoch"))
        prepared = prepared.withColumn("_shard", F.col("_shard").cast("int")).unionByName(known, allowMissingColumns=True)
    arranged = prepared.repartition(*unit).sortWithinPartitions(*unit, "_epoch", *order).select(*unit, "_y", "_ids", "_vals")
    out_schema = T.StructType([f for f in prepared.schema.fields if f.name in groups] + [
        T.StructField("feature_id", T.IntegerType()), T.StructField("weight", T.DoubleType())])

    def train(batches):
        current, run = None, None

        def result():
            touched, weights = run.weights()
            out = pd.DataFrame({"feature_id": touched.astype(np.int32), "weight": weights})
            for name, value in zip(groups, current):
                out[name] = value
            return out[[f.name for f in out_schema.fields]]

        for pdf in batches:
            for *place, y, ids, vals in pdf.itertuples(index=False, name=None):
                if place != current:
                    if run is not None:
                        yield result()
                    current, run = place, SgdPass(eta, mu)
                ids, vals = np.asarray(ids, dtype=np.int64), np.asarray(vals, dtype=np.float64)
                if y == y:
                    run.step(ids, vals, y)
                else:
                    run.start(ids, vals)
        if run is not None:
            yield result()

    python_workers_import(samples.sparkSession)
    per_shard = arranged.mapInPandas(train, out_schema)
    return (per_shard.groupBy(*groups, "feature_id")
            .agg((F.sum("weight") / F.lit(float(n_shards))).alias("weight")))


def sgd_averaged(samples: DataFrame, rounds: int, n_shards: int, **options) -> DataFrame:
    """Logistic regression by SGD on ``n_shards`` tasks at once, as good as one sequential pass.

    A single average over many shards learns too little, because each shard sees few rows.
    Here every round is a pass over all samples, and all shards start it from the mean
    weights of the last round. ``rounds`` near ``n_shards`` gives each shard as many steps
    as a sequential pass has. ``options`` are those of :func:`sgd_logistic`.
    """
    samples = samples.where(F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    weights = None
    for _ in range(rounds):
        weights = checkpointed(sgd_logistic(samples, n_shards=n_shards, start=weights, **options))
    samples.unpersist()
    return weights


def train_ensemble(samples: DataFrame, n_models: int = 5, ratio: float = 0.4, eta: float = 0.01, mu: float = 0.0,
                   key: str = "patient_id", order_by: list[str] | None = None, seed: int = 7,
                   n_shards: int = 1, rounds: int = 1) -> DataFrame:
    """One SGD model per bag: (model_id, feature_id, weight).

    Rows enter each of ``n_models`` bags independently with probability
    ``ratio``; every model trains on its own bag only, all models in the same
    grouped pass. With several ``rounds`` the shards of a model are averaged after each, as in
    :func:`sgd_averaged`.
    """
    from medtrail.operators.sampling import bagging_samples
    bags = bagging_samples(samples, n_models, ratio, seed, key=key)
    options = dict(eta=eta, mu=mu, order_by=order_by, key=key, seed=seed, group_by=["model_id"])
    return sgd_averaged(bags, rounds, n_shards, **options) if rounds > 1 else sgd_logistic(bags, n_shards=n_shards, **options)


def _pairs(samples: DataFrame, key: str) -> DataFrame:
    return samples.select(key, F.explode_outer("features").alias("_p")).select(
        key, F.col("_p.feature_id").alias("feature_id"), F.col("_p.value").alias("value"))


def _ordered_sum(products) -> Column:
    """Sum of an array's ``p`` fields from left to right, nulls as 0.

    Summing in feature-id order makes a row's margin the same bit for bit on
    every run, whatever order the shuffle delivered the products in.
    """
    return F.aggregate(products, F.lit(0.0), lambda acc, s: acc + F.coalesce(s["p"], F.lit(0.0)))


def _sum_in_rows(model: pa.Table, model_ids: list[int]):
    """The margins of Arrow batches (key, features) under each model, summed in feature-id order."""
    model = model.filter(pc.is_valid(model["feature_id"]))
    ids, place = np.unique(model["feature_id"].to_numpy(), return_inverse=True)
    weights = np.zeros((len(model_ids), len(ids) + 1))  # the last column is for unknown features
    of, weight = model["model_id"].to_numpy(), np.nan_to_num(model["weight"].to_numpy(), nan=0.0)
    for m, model_id in enumerate(model_ids):
        np.add.at(weights[m], place[of == model_id], weight[of == model_id])

    def run(batches):
        for batch in batches:
            key, features = batch.columns
            row = np.repeat(np.arange(len(key)), pc.fill_null(pc.list_value_length(features), 0).to_numpy(zero_copy_only=False))
            pairs = features.flatten()
            feature, value = (pc.struct_field(pairs, name) for name in ("feature_id", "value"))
            known = pc.and_(pc.is_valid(feature), pc.is_valid(value)).to_numpy(zero_copy_only=False)
            row, feature, value = row[known], feature.filter(pa.array(known)).to_numpy(), value.filter(pa.array(known)).to_numpy()
            order = np.lexsort((feature, row))
            row, feature, value = row[order], feature[order], value[order]
            at = np.searchsorted(ids, feature)
            at[at < len(ids)] = np.where(ids[at[at < len(ids)]] == feature[at < len(ids)], at[at < len(ids)], len(ids))
            sums = [np.bincount(row, w[at] * value, len(key)) for w in weights]
            yield pa.RecordBatch.from_arrays([key, pa.array(list(np.stack(sums, 1)), pa.list_(pa.float64()))], names=["key", "margins"])
    return run


def _margins(samples: DataFrame, weights: DataFrame, model_ids: list[int], key: str) -> DataFrame:
    """(key, margins): for each of ``model_ids`` the sum of weight * value over the row's pairs, 0 for empty rows."""
    weights = weights.select("model_id", "feature_id", F.col("weight").cast("double").alias("weight"))
    model = weights.limit(SMALL_MODEL + 1).toArrow()
    if model.num_rows <= SMALL_MODEL:
        python_workers_import(samples.sparkSession)
        rows = samples.select(F.col(key).alias("key"), "features")
        key_type = samples.schema[key].dataType.simpleString()
        return rows.mapInArrow(_sum_in_rows(model, model_ids), f"key {key_type}, margins array<double>").withColumnRenamed("key", key)
    joined = _pairs(samples, key).join(weights, "feature_id", "left")
    per_row = joined.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        F.col("model_id"), F.col("feature_id"), (F.col("weight") * F.col("value")).alias("p")))).alias("_prods"))
    return per_row.select(key, F.array(*[_ordered_sum(F.filter("_prods", _member(m))) for m in model_ids]).alias("margins"))


def _member(model_id: int):
    def keep(s: Column) -> Column:
        return s["model_id"] == F.lit(model_id)
    return keep


def score_linear(samples: DataFrame, weights: DataFrame, key: str = "patient_id") -> DataFrame:
    """(key, margin, probability, label): label 1 only when probability > 0.5. ``key`` is unique."""
    m = _margins(samples, weights.withColumn("model_id", F.lit(0)), [0], key).select(key, F.col("margins")[0].alias("margin"))
    return m.select(key, "margin", sigmoid("margin").alias("probability"),
                    (sigmoid("margin") > 0.5).cast("int").alias("label"))


def score_ensemble(samples: DataFrame, weights: DataFrame, model_ids: list[int], key: str = "patient_id") -> DataFrame:
    """(key, score, label): the mean of the members' probabilities, label 1 when > 0.5. ``key`` is unique.

    A member without any weight on a row's features contributes p = 0.5.
    """
    ids = sorted(int(m) for m in model_ids)
    total = F.aggregate("margins", F.lit(0.0), lambda total, margin: total + sigmoid(margin))
    return _margins(samples, weights, ids, key).select(key, (total / F.lit(float(len(ids)))).alias("score")).select(
        key, "score", (F.col("score") > 0.5).cast("int").alias("label"))
