"""Classifiers on labelled sparse samples, and their validation schemes.

Logistic regression, linear SVM and a Gini decision tree come from
``pyspark.ml``; each fit is a distributed job. Regularisation follows the
"C" convention, penalty 1/(2C)·||w||² against the summed loss, which is
``regParam = 1 / (C · n)`` on Spark's per-row mean loss. Solvers stop at a
relative tolerance of 1e-4 (the usual default for these models): on the
mortality samples a tighter 1e-6 costs a third more iterations, each a Spark
job, and leaves test accuracy unchanged.
"""

from __future__ import annotations

import warnings

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.operators.metrics import classification_metrics
from medtrail.operators.sampling import kfold_assign, shuffle_split_assign
from medtrail.operators.vectors import fit_input, sparse_to_vector


def feature_width(*samples: DataFrame) -> int:
    """One more than the largest feature id in any of the sample tables."""
    width = 0
    for s in samples:
        top = s.select(F.max(F.array_max(F.transform("features", lambda p: p["feature_id"])))).first()[0]
        width = max(width, (top or -1) + 1)
    return max(width, 1)


def _vectors(samples: DataFrame, width: int) -> DataFrame:
    return samples.select("patient_id", F.col("label").cast("double").alias("label"),
                          sparse_to_vector("features", width).alias("vector"))


def _converged(solver, tr: DataFrame):
    """The fitted model; a warning when it stopped at the iteration limit instead of the tolerance."""
    model = solver.fit(tr)
    summary = model.summary if not callable(model.summary) else model.summary()
    if summary.totalIterations >= solver.getMaxIter():
        warnings.warn(f"{type(solver).__name__} stopped after {summary.totalIterations} iterations", stacklevel=3)
    return model


def _fit_lr(tr: DataFrame, n: int, c: float):
    solver = LogisticRegression(featuresCol="vector", labelCol="label", regParam=1.0 / (c * max(n, 1)),
                                elasticNetParam=0.0, standardization=False, fitIntercept=True,
                                maxIter=1000, tol=1e-6)
    return _converged(solver, tr)


def _fit_svm(tr: DataFrame, n: int, c: float):
    # The hinge loss has corners, where steps finer than this gain nothing.
    solver = LinearSVC(featuresCol="vector", labelCol="label", regParam=1.0 / (c * max(n, 1)),
                       standardization=False, fitIntercept=True, maxIter=1000, tol=1e-4)
    return _converged(solver, tr)


def _fit_tree(tr: DataFrame, max_depth: int):
    return DecisionTreeClassifier(featuresCol="vector", labelCol="label", impurity="gini",
                                  maxDepth=max_depth, seed=0).fit(tr)


def _lr_scores(model, te: DataFrame) -> DataFrame:
    out = model.transform(te).select("patient_id", vector_to_array("probability")[1].alias("probability"))
    return out.withColumn("label", (F.col("probability") > 0.5).cast("int"))


def _svm_scores(model, te: DataFrame) -> DataFrame:
    out = model.transform(te).select("patient_id", vector_to_array("rawPrediction")[1].alias("margin"))
    return out.withColumn("label", (F.col("margin") > 0).cast("int"))


def _tree_scores(model, te: DataFrame) -> DataFrame:
    return model.transform(te).select("patient_id", F.col("prediction").cast("int").alias("label"))


def logistic_regression(train: DataFrame, test: DataFrame, c: float = 1.0, width: int | None = None) -> DataFrame:
    """(patient_id, probability, label) for the test rows, L2 with intercept."""
    width = width or feature_width(train, test)
    tr, n = fit_input(_vectors(train, width))
    model = _fit_lr(tr, n, c)
    tr.unpersist()
    return _lr_scores(model, _vectors(test, width))


def linear_svm(train: DataFrame, test: DataFrame, c: float = 1.0, width: int | None = None) -> DataFrame:
    """(patient_id, margin, label) for the test rows; label 1 when the margin is positive."""
    width = width or feature_width(train, test)
    tr, n = fit_input(_vectors(train, width))
    model = _fit_svm(tr, n, c)
    tr.unpersist()
    return _svm_scores(model, _vectors(test, width))


def decision_tree(train: DataFrame, test: DataFrame, max_depth: int = 3, width: int | None = None) -> DataFrame:
    """(patient_id, label) for the test rows from a Gini tree of depth at most ``max_depth``."""
    width = width or feature_width(train, test)
    tr, _ = fit_input(_vectors(train, width))
    model = _fit_tree(tr, max_depth)
    tr.unpersist()
    return _tree_scores(model, _vectors(test, width))


def _score_pairs(predicted: DataFrame, test: DataFrame) -> DataFrame:
    return predicted.select("patient_id", F.col("label").alias("prediction")).join(
        test.select("patient_id", "label"), "patient_id")


def compare_classifiers(train: DataFrame, test: DataFrame, c: float = 1.0, max_depth: int = 3) -> DataFrame:
    """Five test metrics and the test size for each of the three models.

    The train and test vectors are built and cached once and shared by the
    three fits.
    """
    width = feature_width(train, test)
    tr, n = fit_input(_vectors(train, width))
    te = _vectors(test, width).cache()
    fitted = {
        "logistic_regression": _lr_scores(_fit_lr(tr, n, c), te),
        "linear_svm": _svm_scores(_fit_svm(tr, n, c), te),
        "decision_tree": _tree_scores(_fit_tree(tr, max_depth), te),
    }
    rows = []
    for name, predicted in fitted.items():
        m = classification_metrics(_score_pairs(predicted, te)).first()
        rows.append((name, m["accuracy"], m["auc"], m["precision"], m["recall"], m["f1"],
                     int(m["tp"] + m["fp"] + m["fn"] + m["tn"])))
    tr.unpersist()
    te.unpersist()
    return train.sparkSession.createDataFrame(
        rows, "model string, accuracy double, auc double, precision double, recall double, f1 double, "
              "test_rows bigint")


def kfold_cv(samples: DataFrame, k: int = 5, c: float = 1.0, shuffle: bool = False, seed: int = 7) -> DataFrame:
    """(folds, mean_accuracy, mean_auc) of logistic regression over contiguous folds."""
    folded = kfold_assign(samples, k, shuffle=shuffle, seed=seed).cache()
    width = feature_width(folded)
    accs, aucs = [], []
    for f in range(k):
        test = folded.filter(F.col("fold") == f)
        train = folded.filter(F.col("fold") != f)
        if test.isEmpty() or train.isEmpty():
            continue
        pred = logistic_regression(train, test, c, width)
        m = classification_metrics(_score_pairs(pred, test)).first()
        accs.append(m["accuracy"])
        if m["auc"] is not None:
            aucs.append(m["auc"])
    folded.unpersist()
    spark = samples.sparkSession
    return spark.createDataFrame(
        [(k, sum(accs) / len(accs) if accs else None, sum(aucs) / len(aucs) if aucs else None)],
        "folds int, mean_accuracy double, mean_auc double")


def shuffle_split_cv(samples: DataFrame, n_splits: int = 5, test: float = 0.2, c: float = 1.0,
                     seed: int = 7) -> DataFrame:
    """(repeats, test_rows, mean_accuracy, mean_auc) over seeded random hold-outs.

    Each sample's vector is built and cached once, with the repeats that test it.
    """
    assigned, n_test = shuffle_split_assign(samples.select("patient_id"), n_splits, test, seed)
    tested = assigned.groupBy("patient_id").agg(
        F.collect_set(F.when(F.col("split") == "test", F.col("repeat"))).alias("tested"))
    rows, n = fit_input(_vectors(samples, feature_width(samples)).join(tested, "patient_id"))
    accs, aucs = [], []
    for r in range(n_splits):
        in_test = F.array_contains("tested", r)
        model = _fit_lr(rows.filter(~in_test), n - n_test, c)
        scored = model.transform(rows.filter(in_test)).select(
            "label", (vector_to_array("probability")[1] > 0.5).cast("int").alias("prediction"))
        m = classification_metrics(scored).first()
        accs.append(m["accuracy"])
        if m["auc"] is not None:
            aucs.append(m["auc"])
    rows.unpersist()
    return samples.sparkSession.createDataFrame(
        [(n_splits, n_test, sum(accs) / len(accs), sum(aucs) / len(aucs) if aucs else None)],
        "repeats int, test_rows bigint, mean_accuracy double, mean_auc double")
