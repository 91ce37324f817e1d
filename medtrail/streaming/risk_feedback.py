"""Predict the severity of each patient vector as it arrives, then learn from the physician's label.

Every micro-batch starts from the weights that the last one left. Its lines are dealt to a
fixed number of shards, which work side by side. A shard scores each line with what it
has learned so far and only then learns from it. The mean of the shards' weights is the
batch's result.

A batch writes its scores and weights to a folder of its own and names that folder in a commit
as its last step. A batch that was cut off has no commit and runs again from the same
weights; one that has a commit is skipped. So each line is scored and learned once,
whatever stops the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medtrail.operators.linear import SgdPass
from medtrail.session import python_workers_import
from medtrail.sources.files import parse_svmlight

STEP = "line string, label double, probability double, feature_id int, weight double"
COMMIT = "batch long, folder string"


def _score_then_learn(eta: float, mu: float):
    """Rows come shard by shard, first the weights to start from (without a line), then the lines."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, learner = None, SgdPass(eta, mu)

        def learned() -> pd.DataFrame:
            ids, weights = learner.weights()
            return pd.DataFrame({"line": None, "label": np.nan, "probability": np.nan, "feature_id": ids.astype(np.int32), "weight": weights})

        for rows in batches:
            scores, kept = [], []
            for at, (place, line, label, ids, values) in enumerate(rows.itertuples(index=False, name=None)):
                if place != shard:
                    if shard is not None:
                        yield learned()
                    shard, learner = place, SgdPass(eta, mu)
                ids, values = np.asarray(ids, np.int64), np.asarray(values, np.float64)
                if line is None:
                    learner.start(ids, values)
                else:
                    known = label == label  # a line without a readable label is scored only
                    scores.append(learner.step(ids, values, label) if known else learner.probability(ids, values))
                    kept.append(at)
            scored = rows.iloc[kept]
            yield pd.DataFrame({"line": scored["line"], "label": scored["label"], "probability": scores,
                                "feature_id": pd.array([None] * len(kept), "Int32"), "weight": np.nan})
        if shard is not None:
            yield learned()
    return run


def _commits(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """Number and folder of every finished batch, in order."""
    # The first row stands for no batch; it only makes the folder exist.
    spark.createDataFrame([(-1, "")], COMMIT).write.mode("ignore").parquet(f"{out_dir}/commits/batch_none")
    rows = spark.read.schema(COMMIT).option("recursiveFileLookup", True).parquet(f"{out_dir}/commits").where("batch >= 0")
    return sorted((r.batch, r.folder) for r in rows.collect())


def learned_weights(spark: SparkSession, out_dir: str) -> DataFrame:
    """(feature_id, weight): the model after the last finished batch."""
    done = _commits(spark, out_dir)
    if not done:
        return spark.createDataFrame([], "feature_id int, weight double")
    return spark.read.parquet(f"{out_dir}/{done[-1][1]}/weights")


def scored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """(line, label, probability, predicted) of every line taken so far."""
    folders = [f"{out_dir}/{folder}/steps" for _, folder in _commits(spark, out_dir)]
    steps = spark.read.schema(STEP).parquet(*folders) if folders else spark.createDataFrame([], STEP)
    return steps.where("line IS NOT NULL").select("line", "label", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"))


def _take(out_dir: str, eta: float, mu: float, shards: int):
    def run(lines: DataFrame, batch: int) -> None:
        spark = lines.sparkSession
        if any(batch == done for done, _ in _commits(spark, out_dir)):
            return
        folder = f"batch-{batch}-{uuid.uuid4().hex[:12]}"
        place = (F.monotonically_increasing_id() % shards).cast("int").alias("shard")
        readable = F.filter("features", lambda s: (s["feature_id"] >= 0) & s["value"].isNotNull())
        arrived = parse_svmlight(lines.withColumn("text", F.coalesce("line", F.lit(""))), "text").withColumn("features", readable).select(
            place, F.coalesce("line", F.lit("")).alias("line"), "label",
            F.col("features.feature_id").alias("ids"), F.col("features.value").alias("values"))
        known = learned_weights(spark, out_dir).select(
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(None).cast("string").alias("line"),
            F.lit(None).cast("double").alias("label"), F.array("feature_id").alias("ids"), F.array("weight").alias("values"))
        dealt = known.union(arrived).repartition("shard").sortWithinPartitions("shard", F.col("line").isNotNull())
        python_workers_import(spark)
        dealt.mapInPandas(_score_then_learn(eta, mu), STEP).write.parquet(f"{out_dir}/{folder}/steps")
        parts = spark.read.schema(STEP).parquet(f"{out_dir}/{folder}/steps").where("feature_id IS NOT NULL")
        (parts.groupBy("feature_id").agg((F.sum("weight") / F.lit(float(shards))).alias("weight"))
         .write.parquet(f"{out_dir}/{folder}/weights"))
        _commit(spark, out_dir, batch, folder)
    return run


def _commit(spark: SparkSession, out_dir: str, batch: int, folder: str) -> None:
    spark.createDataFrame([(batch, folder)], COMMIT).coalesce(1).write.parquet(f"{out_dir}/commits/{folder}")


def learn_from_stream(lines: DataFrame, out_dir: str, eta: float = 0.01, mu: float = 0.0, shards: int = 4,
                      until_done: bool = True) -> StreamingQuery:
    """Start scoring and learning from a stream with a text column ``line`` in SVMLight form.

    ``out_dir`` keeps the weights, the scores and the place in the stream; started again with
    the same folder, the job goes on where it stopped. A null line counts as an empty one. With ``until_done`` it takes what is
    there and ends, else it waits for more.
    """
    writer = lines.writeStream.foreachBatch(_take(out_dir.rstrip("/"), eta, mu, shards)).option("checkpointLocation", f"{out_dir}/progress")
    return (writer.trigger(availableNow=True) if until_done else writer).start()
