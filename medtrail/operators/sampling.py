"""Seeded splits, bags and folds.

Draws come from ``uniform_draw(seed, keys)``: a hash of the seed and the row's
own key, so a split does not change with partitioning, file order or reruns.
Each purpose uses its own seed stream, which keeps splits, bags and shards
independent of one another.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.functions.expressions import uniform_draw
from medtrail.operators.ordering import positions


def train_test_split(samples: DataFrame, test: float = 0.2, seed: int = 7, key: str = "patient_id") -> DataFrame:
    """Add ``split``: 'test' when the row's draw is at most ``test``, else 'train'."""
    draw = uniform_draw(f"split-{seed}", key)
    return samples.withColumn("split", F.when(draw <= test, F.lit("test")).otherwise(F.lit("train")))


def bagging_samples(samples: DataFrame, n_models: int = 5, ratio: float = 0.4, seed: int = 7,
                    key: str = "patient_id") -> DataFrame:
    """One row per (sample, model_id) chosen: model m takes a row when its draw < ``ratio``.

    Each model draws independently, so a row can enter several bags, never
    one bag twice. The explode is per row and needs no shuffle.
    """
    with_models = samples.withColumn("model_id", F.explode(F.sequence(F.lit(1), F.lit(n_models))))
    draw = uniform_draw(f"bag-{seed}", "model_id", key)
    return with_models.filter(draw < ratio).withColumn("model_id", F.col("model_id").cast("int"))


def kfold_assign(samples: DataFrame, k: int = 5, key: str = "patient_id", shuffle: bool = False,
                 seed: int = 7) -> DataFrame:
    """Add ``fold``: contiguous blocks of ``key`` order, fold = floor(rank * k / N).

    With ``shuffle`` the order is the seeded draw instead of the key. N is one
    scalar count; ranks come from the range-partitioned position helper.
    """
    order = [uniform_draw(f"fold-{seed}", key).asc(), F.col(key).asc()] if shuffle else [F.col(key).asc()]
    n = samples.count()
    ranked = positions(samples.select(key), order, name="_rank")
    fold = F.floor(F.col("_rank") * F.lit(k) / F.lit(max(n, 1))).cast("int")
    return samples.join(ranked.select(key, fold.alias("fold")), key)


def shuffle_split_assign(samples: DataFrame, n_splits: int = 5, test: float = 0.2, seed: int = 7,
                         key: str = "patient_id") -> tuple[DataFrame, int]:
    """One row per (sample, repeat) with ``split``, and the test size ceil(test * N).

    Each repeat orders rows by the draw of (seed, repeat, key), ties broken by
    key, and sends the first ceil(test * N) rows to 'test'. The same seed
    always gives the same splits.
    """
    n = samples.count()
    n_test = int(math.ceil(test * n - 1e-9))
    reps = (samples.select(key).withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
            .withColumn("repeat", F.col("repeat").cast("int")))
    reps = reps.withColumn("_u", uniform_draw(f"shuffle-{seed}", "repeat", key))
    ranked = positions(reps, [F.col("_u").asc(), F.col(key).asc()], name="_rank", partition_by=["repeat"])
    out = ranked.withColumn("split", F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train")))
    return samples.join(out.drop("_u", "_rank"), key), n_test
