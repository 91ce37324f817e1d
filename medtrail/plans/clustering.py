"""Clustering jobs over phenotype features: vectors, scaling, PCA, k-means,
Gaussian mixtures, NMF and purity against the rule-based phenotype.

Features come from ``union_features`` (diagnosis counts, medication counts,
mean lab values, names prefixed by domain), either over all codes or limited
to the candidate lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtrail.operators import cluster, metrics, vectors
from medtrail.operators.features import build_vocabulary, encode_features, sparse_rows
from medtrail.operators import phenotype as ph
from medtrail.operators.ordering import positions
from medtrail.plans import phenotype as P
from medtrail.plans.common import output_dir

FEATURE_SETS = ("all", "filtered")
K = 3
SEED = 0


def feature_vectors(spark: SparkSession, data_dir: str, filtered: bool) -> tuple[DataFrame, int]:
    """(patient_id, size, features) over the byte-ordered vocabulary, and its width."""
    tuples = P.union_features(spark, data_dir, filtered)
    rows, vocab = vectors.assemble_vectors(tuples)
    return rows, vocab.count()


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse row per patient as wide as the vocabulary of all phenotype features."""
    return feature_vectors(spark, data_dir, False)[0]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the candidate-filtered features, absent entries 0."""
    rows, width = feature_vectors(spark, data_dir, True)
    return vectors.standardize(rows, width)


def pca_project(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Standardised filtered features projected on their top ``k`` components."""
    return vectors.pca_project(standardize_features(spark, data_dir).cache(), k)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 3) on the principal-component coordinates."""
    return cluster.kmeans_clusters(pca_project(spark, data_dir).cache(), K, 20, SEED)


def gmm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian mixture (3 components) on the principal-component coordinates."""
    return cluster.gmm_clusters(pca_project(spark, data_dir).cache(), K, 20, SEED)


def diagnostic_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """V: one dense row per patient over the diagnostic candidate codes in byte order.

    Columns are every distinct code of the list; a patient appears when it has
    a diagnosis count for at least one of them.
    """
    codes = P.code_list(spark, data_dir, "diagnostic").distinct()
    vocab = positions(codes, [F.col("code").asc()], name="feature_id").select(
        F.col("feature_id").cast("int"), F.col("code").alias("feature"))
    d = vocab.count()
    counts = ph.diagnosis_features(P.load_diagnostics(spark, data_dir), codes)
    rows = sparse_rows(encode_features(counts.withColumnRenamed("code", "feature"), vocab, "feature"))
    return rows.select("patient_id", vectors.dense_array("features", d).alias("row")), d


def nmf_factorize(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = K,
                  max_iter: int = 200, tol: float = 1e-4, seed: int = SEED) -> DataFrame:
    """W of the NMF of the diagnostic count matrix; H is stored as (i, j, value)."""
    v, _ = diagnostic_matrix(spark, data_dir)
    w, h, _ = cluster.nmf(v, k, max_iter, tol, seed)
    base = output_dir(spark, out_dir, "nmf")
    cluster.factor_entries(h, spark).write.mode("errorifexists").parquet(base + "/H")
    w.write.mode("errorifexists").parquet(base + "/W")
    return spark.read.parquet(base + "/W")


def phenotype_clustering_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity of k-means, GMM and NMF clusterings against the phenotype, on all and filtered features."""
    labels = P.t2dm_phenotype(spark, data_dir).cache()
    results = []
    for feature_set in FEATURE_SETS:
        rows, width = feature_vectors(spark, data_dir, feature_set == "filtered")
        rows = rows.cache()
        pcs = vectors.pca_project(vectors.standardize(rows, width), 10).cache()
        dense = rows.select("patient_id", vectors.dense_array("features", width).alias("row"))
        w, _, _ = cluster.nmf(dense, K, 200, 1e-4, SEED)
        assignments = {
            "kmeans": cluster.kmeans_clusters(pcs, K, 20, SEED),
            "gmm": cluster.gmm_clusters(pcs, K, 20, SEED),
            "nmf": cluster.argmax_clusters(w, "w"),
        }
        for method, assigned in assignments.items():
            score = metrics.cluster_purity(cluster.join_cluster_labels(assigned, labels)).first()
            results.append((method, feature_set, int(score["patients"] or 0), score["purity"]))
    return spark.createDataFrame(results, "method string, feature_set string, patients bigint, purity double")
