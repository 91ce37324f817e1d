"""From long-form tuples to per-patient vectors, and the vector-level transforms.

Sparse rows become ``pyspark.ml`` vectors without a Python UDF: each row is
written as the vector's JSON form and parsed back with a vector-typed
schema. Dense arrays are built with higher-order functions, from the row's pairs
and the zeros between them. Scaling uses ``pyspark.ml``. PCA multiplies the data with small blocks of
vectors and never forms the covariance, so wide vocabularies are fine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medtrail.operators.features import build_vocabulary, encode_features, sparse_rows
from medtrail.operators.matrix import matrix_multiply
from medtrail.session import python_workers_import


ROWS_PER_FIT_PARTITION, CELLS_PER_FIT_PARTITION = 50_000, 4_000_000


def fit_input(df: DataFrame, rows: int | None = None, width: int = 1) -> tuple[DataFrame, int]:
    """``df`` cached in about one partition per 50,000 rows, and its row count.

    Rows that are dense arrays of ``width`` numbers get a partition per 4 million numbers.

    Iterative estimators run one Spark job per iteration; tasks over a few
    rows cost more in scheduling than in work, so the partition count follows
    the data size instead of the upstream shuffle width.
    """
    cached = df.cache()
    n = cached.count() if rows is None else rows
    parts = max(1, math.ceil(n / ROWS_PER_FIT_PARTITION), math.ceil(n * width / CELLS_PER_FIT_PARTITION))
    current = cached.rdd.getNumPartitions()
    if parts == current:
        return cached, n
    sized = (cached.coalesce(parts) if parts < current else cached.repartition(parts)).cache()
    sized.count()
    cached.unpersist()
    return sized, n


def sparse_to_vector(features: Column | str, size: int | Column) -> Column:
    """An ML sparse vector of ``size`` from an array of (feature_id, value) pairs."""
    f = F.col(features) if isinstance(features, str) else features
    size_col = F.lit(size) if isinstance(size, int) else size
    body = F.struct(F.lit(0).alias("type"), size_col.alias("size"),
                    F.transform(f, lambda s: s["feature_id"]).alias("indices"),
                    F.transform(f, lambda s: s["value"]).alias("values"))
    schema = T.StructType([T.StructField("v", VectorUDT())])
    return F.from_json(F.to_json(F.struct(body.alias("v"))), schema)["v"]


def dense_array(features: Column | str, size: int) -> Column:
    """A dense array<double> of ``size`` from (feature_id, value) pairs, absent entries 0."""
    f = F.col(features) if isinstance(features, str) else features
    inside = F.array_sort(F.filter(f, lambda s: (s["feature_id"] >= 0) & (s["feature_id"] < size)))
    before = F.concat(F.array(F.lit(-1)), F.transform(inside, lambda s: s["feature_id"].cast("int")))
    # Each pair with the zeros before it; the last id has no pair after it, only zeros.
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    return F.flatten(F.zip_with(inside, before, lambda s, last: F.when(s.isNull(), zeros(F.lit(size - 1) - last)).otherwise(
        F.concat(zeros(s["feature_id"] - last - 1), F.array(F.coalesce(s["value"].cast("double"), F.lit(0.0)))))))


def assemble_vectors(tuples: DataFrame, vocabulary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(patient_id, size, features) rows over a byte-ordered vocabulary, and that vocabulary.

    ``tuples`` is (patient_id, feature, value); without ``vocabulary`` one is
    derived from the distinct names.
    """
    vocab = vocabulary if vocabulary is not None else build_vocabulary(tuples, "feature")
    size = vocab.count()
    rows = sparse_rows(encode_features(tuples, vocab, "feature"))
    return rows.select("patient_id", F.lit(size).cast("int").alias("size"), "features"), vocab


def with_vector(rows: DataFrame, out: str = "vector") -> DataFrame:
    """Add an ML vector column from ``size`` and ``features``."""
    return rows.withColumn(out, sparse_to_vector("features", F.col("size")))


def standardize(rows: DataFrame, size: int, features: str = "features") -> DataFrame:
    """(patient_id, z): z-scores per feature with absent entries 0 and sample deviation.

    A feature with zero deviation (or a single patient) gives 0.
    """
    vec, _ = fit_input(rows.select("patient_id", sparse_to_vector(features, size).alias("v")), width=size)
    model = StandardScaler(withMean=True, withStd=True, inputCol="v", outputCol="zv").fit(vec)
    scaled = model.transform(vec)
    return scaled.select("patient_id", vector_to_array("zv").alias("z"))


def covariance_times(rows: DataFrame, block: np.ndarray, n: int, column: str = "z") -> np.ndarray:
    """The sample covariance of the ``n`` centred rows times ``block`` (d x b), in one pass.

    Each task sums its own rows, Spark adds up the tasks' sums, and d x b numbers reach the driver.
    """
    d, b = block.shape

    def run(batches):
        total = np.zeros((d, b))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, d)
            total += x.T @ (x @ block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d, dtype=np.int32)), *map(pa.array, total.T.copy())],
                                         names=["at", *(f"c{j}" for j in range(b))])

    python_workers_import(rows.sparkSession)
    parts = rows.select(column).mapInArrow(run, ", ".join(["at int", *(f"c{j} double" for j in range(b))]))
    sums = parts.groupBy("at").agg(*[F.sum(f"c{j}").alias(f"c{j}") for j in range(b)]).toArrow()
    out = np.zeros((d, b))
    out[sums["at"].to_numpy()] = np.stack([sums[f"c{j}"].to_numpy() for j in range(b)], axis=1)
    return out / max(1, n - 1)


def principal_components(rows: DataFrame, width: int, k: int, n: int, column: str = "z", tolerance: float = 1e-7) -> np.ndarray:
    """The top ``k`` unit eigenvectors (d x k) of the covariance of ``n`` centred rows, largest eigenvalue first.

    Block Lanczos: every pass over the data widens the searched space by the image of the last
    block. It ends when each component is an eigenvector up to ``tolerance`` times its
    eigenvalue, or when the space is complete.
    """
    block = np.linalg.qr(np.random.default_rng(7).standard_normal((width, min(width, k + 10))))[0]
    basis = images = np.zeros((width, 0))
    while True:
        image = covariance_times(rows, block, n, column)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        small = basis.T @ images
        values, mix = np.linalg.eigh((small + small.T) / 2)
        values, mix = values[::-1][:k], mix[:, ::-1][:, :k]
        components = basis @ mix
        residuals = np.linalg.norm(images @ mix - components * values, axis=0)
        if np.all(residuals <= tolerance * np.maximum(values, 1e-9 * max(values[0], 0.0))) or basis.shape[1] == width:
            return components
        size = np.linalg.norm(image)
        for _ in range(2):  # once more, against rounding
            image = image - basis @ (basis.T @ image)
        directions, lengths, _ = np.linalg.svd(image, full_matrices=False)
        block = directions[:, lengths > 1e-12 * size][:, :width - basis.shape[1]]
        if not block.shape[1]:
            return components


def pca_project(z_rows: DataFrame, k: int = 10, column: str = "z") -> DataFrame:
    """(patient_id, pc): dot products with the top ``k`` principal components.

    The input is already centred (z-scores), so the products are the principal-component scores.
    """
    width = len(z_rows.select(column).first()[0])
    rows, n = fit_input(z_rows.select("patient_id", column), width=width)
    components = principal_components(rows, width, max(1, min(k, width)), n, column)
    return matrix_multiply(rows, components, column, out="pc")
