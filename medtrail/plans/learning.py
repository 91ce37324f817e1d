"""Learning jobs: SGD models and ensembles over SVMLight lines, classifiers and
validation over mortality samples, and scoring of new patients.

Lines of ``sample_lines`` are identified by their file's path below the table's folder and
their row index, from the Parquet metadata. This fixes both their input order (the visit
order of a sequential SGD pass) and their seeded draws, whatever folder the table lies in
and however Spark splits its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtrail.operators import classify, cohorts, features, linear, metrics, sampling
from medtrail.operators.explain import explain_model
from medtrail.operators.similar import similar_rows
from medtrail.plans.common import output_dir, tables
from medtrail.plans.mortality import count_samples, mortality_count_samples
from medtrail.session import read_table
from medtrail.sources.files import parse_svmlight
from medtrail.sources.sinks import export_predictions, load_models, save_models, svmlight_line, write_svmlight
from medtrail.streaming.risk_feedback import learn_from_stream, scored_lines

LINE_KEY = "line_id"
LINE_ORDER = ["_file", "_row"]
SEED = 7

READ_SVMLIGHT_LINES_SQL = """
SELECT CAST(t[1] AS DOUBLE) AS label,
       list_transform(t[2:], lambda x: {'feature_id': CAST(split_part(x, ':', 1) AS INTEGER),
                                        'value': CAST(split_part(x, ':', 2) AS DOUBLE)}) AS features
FROM (SELECT string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS t FROM sample_lines) s
"""


# -------------------------------------------------------------- SVMLight lines

def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """sample_lines parsed, with ``line_id`` and the input-order columns."""
    raw = read_table(spark, data_dir, "sample_lines").select(
        "line", F.substring_index("_metadata.file_path", "/sample_lines.parquet", -1).alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    keyed = raw.withColumn(LINE_KEY, F.concat_ws(":", "_file", F.col("_row").cast("string")))
    return parse_svmlight(keyed, "line")


def read_svmlight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as (label, features); label-only lines give an empty row."""
    return parsed_lines(spark, data_dir).select("label", "features")


def _split_lines(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = SEED) -> DataFrame:
    return sampling.train_test_split(parsed_lines(spark, data_dir), test, seed, key=LINE_KEY)


def _train_store(spark: SparkSession, lines: DataFrame, path: str, eta: float, mu: float,
                 seed: int, n_shards: int = 1, rounds: int = 1) -> DataFrame:
    options = dict(eta=eta, mu=mu, order_by=LINE_ORDER, key=LINE_KEY, seed=seed)
    weights = (linear.sgd_averaged(lines, rounds, n_shards, **options) if rounds > 1
               else linear.sgd_logistic(lines, n_shards=n_shards, **options))
    save_models(weights, path)
    return load_models(spark, path)


def train_sgd_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, eta: float = 0.01,
                    mu: float = 0.0, seed: int = SEED, n_shards: int = 1, rounds: int = 1) -> DataFrame:
    """One SGD pass over all lines; the stored model as (feature_id, weight).

    One shard is the plain sequential pass, in one task. For many lines take several shards
    and about as many ``rounds``.
    """
    base = output_dir(spark, out_dir, "sgd_model")
    stored = _train_store(spark, parsed_lines(spark, data_dir), base + "/model", eta, mu, seed, n_shards, rounds)
    return stored.select("feature_id", "weight")


def sgd_holdout_roc(spark: SparkSession, data_dir: str, out_dir: str | None = None, eta: float = 0.01,
                    mu: float = 0.0, seed: int = SEED, n_shards: int = 1, rounds: int = 1) -> DataFrame:
    """ROC curve of a stored SGD model on the seeded 20% test share of the lines."""
    base = output_dir(spark, out_dir, "sgd_holdout")
    split = _split_lines(spark, data_dir, seed=seed)
    weights = _train_store(spark, split.filter("split = 'train'"), base + "/model", eta, mu, seed, n_shards, rounds)
    test = split.filter("split = 'test'")
    scored = linear.score_linear(test, weights, key=LINE_KEY).join(
        test.select(LINE_KEY, F.col("label").cast("int").alias("y")), LINE_KEY)
    return metrics.roc_curve(scored, "probability", "y")


def _bagged(spark: SparkSession, lines: DataFrame, path: str, n_models: int, ratio: float, eta: float,
            mu: float, seed: int, n_shards: int = 1, rounds: int = 1) -> DataFrame:
    weights = linear.train_ensemble(lines, n_models, ratio, eta, mu, key=LINE_KEY, order_by=LINE_ORDER, seed=seed,
                                    n_shards=n_shards, rounds=rounds)
    save_models(weights, path)
    return load_models(spark, path)


def train_bagged_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_models: int = 5,
                          ratio: float = 0.4, eta: float = 0.01, mu: float = 0.0, seed: int = SEED) -> DataFrame:
    """Five SGD models on 40% bags of all lines, stored in one model store."""
    base = output_dir(spark, out_dir, "bagged_ensemble")
    return _bagged(spark, parsed_lines(spark, data_dir), base + "/models", n_models, ratio, eta, mu, seed)


def ensemble_holdout_roc(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_models: int = 5,
                         ratio: float = 0.4, eta: float = 0.01, mu: float = 0.0, seed: int = SEED,
                         n_shards: int = 1, rounds: int = 1) -> DataFrame:
    """ROC curve of the reloaded ensemble's mean probability on the test lines."""
    base = output_dir(spark, out_dir, "ensemble_holdout")
    split = _split_lines(spark, data_dir, seed=seed)
    _bagged(spark, split.filter("split = 'train'"), base + "/models", n_models, ratio, eta, mu, seed, n_shards, rounds)
    stored = load_models(spark, base + "/models")
    test = split.filter("split = 'test'")
    scored = linear.score_ensemble(test, stored, list(range(1, n_models + 1)), key=LINE_KEY).join(
        test.select(LINE_KEY, F.col("label").cast("int").alias("y")), LINE_KEY)
    return metrics.roc_curve(scored, "score", "y")


# ---------------------------------------------------- mortality sample models

def _split_samples(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = SEED) -> DataFrame:
    return sampling.train_test_split(count_samples(spark, data_dir), test, seed)


def train_test_split(spark: SparkSession, data_dir: str, out_dir: str | None = None, test: float = 0.2,
                     seed: int = SEED) -> DataFrame:
    """(patient_id, split) for count samples; train and test written as SVMLight folders."""
    base = output_dir(spark, out_dir, "train_test_split")
    split = _split_samples(spark, data_dir, test, seed)
    split.write.mode("errorifexists").parquet(base + "/assigned")
    stored = spark.read.parquet(base + "/assigned")
    for part in ("train", "test"):
        write_svmlight(stored.filter(F.col("split") == part), f"{base}/{part}")
    return stored.select("patient_id", "split")


def bagging_samples(spark: SparkSession, data_dir: str, n_models: int = 5, ratio: float = 0.4,
                    seed: int = SEED) -> DataFrame:
    """(patient_id, model_id) bag memberships of the count samples."""
    return sampling.bagging_samples(count_samples(spark, data_dir), n_models, ratio, seed).select(
        "patient_id", "model_id")


def _cached_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = _split_samples(spark, data_dir).cache()
    return split.filter("split = 'train'"), split.filter("split = 'test'")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split probabilities and labels from L2 logistic regression (C = 1)."""
    train, test = _cached_split(spark, data_dir)
    return classify.logistic_regression(train, test)


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split margins and labels from a linear SVM (C = 1)."""
    train, test = _cached_split(spark, data_dir)
    return classify.linear_svm(train, test)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split labels from a depth-3 Gini tree."""
    train, test = _cached_split(spark, data_dir)
    return classify.decision_tree(train, test)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the three classifiers."""
    train, test = _cached_split(spark, data_dir)
    return classify.compare_classifiers(train, test)


def kfold_cross_validation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold validation of logistic regression over contiguous patient blocks."""
    return classify.kfold_cv(count_samples(spark, data_dir).cache(), k)


def shuffle_split_validation(spark: SparkSession, data_dir: str, n_splits: int = 5, seed: int = SEED) -> DataFrame:
    """Five seeded hold-outs of exactly ceil(0.2 N) samples each."""
    return classify.shuffle_split_cv(count_samples(spark, data_dir).cache(), n_splits, 0.2, seed=seed)


def mortality_ensemble_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  n_models: int = 5, ratio: float = 0.4, eta: float = 0.01, mu: float = 0.0,
                                  seed: int = SEED) -> DataFrame:
    """Events → count samples (SVMLight train/test) → bagged SGD → stored models → test AUC."""
    base = output_dir(spark, out_dir, "mortality_ensemble")
    samples = mortality_count_samples(spark, data_dir, base + "/samples", 0.2, seed)
    split = sampling.train_test_split(samples, 0.2, seed)
    weights = linear.train_ensemble(split.filter("split = 'train'"), n_models, ratio, eta, mu, seed=seed)
    save_models(weights, base + "/models")
    stored = load_models(spark, base + "/models")
    test = split.filter("split = 'test'")
    scored = linear.score_ensemble(test, stored, list(range(1, n_models + 1))).join(
        test.select("patient_id", F.col("label").cast("int").alias("y")), "patient_id")
    auc = metrics.roc_auc(scored, "score", "y").first()["auc"]
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    return spark.createDataFrame([(n_models, int(counts["n"]), int(counts["p"] or 0), auc)],
                                 "models int, test_rows bigint, positives bigint, auc double")


def _new_patient_rows(holdout: DataFrame, feature_map: DataFrame, maxima: DataFrame) -> DataFrame:
    """Sparse rows of new patients: mixed features, scaled by the training maxima."""
    aggregated = features.encode_features(features.mixed_features(holdout), feature_map)
    return features.sparse_rows(features.max_normalize(aggregated, maxima, "feature_id"))


def score_new_patients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on labelled mixed samples, featurise hold-out patients with the training maxima, predict.

    Writes ``patient_id,label`` with a header and returns the stored predictions.
    """
    events, mortality, feature_map, holdout = tables(
        spark, data_dir, "patient_events", "mortality", "feature_map", "holdout_events")
    base = output_dir(spark, out_dir, "score_new_patients")
    built = features.mixed_samples(events, mortality, feature_map)
    train = built["samples"].cache()
    rows = _new_patient_rows(holdout, feature_map, built["maxima"])
    patients = holdout.select("patient_id").distinct()
    new = (patients.join(rows, "patient_id", "left")
           .select("patient_id", F.coalesce("features", F.array().cast(rows.schema["features"].dataType))
                   .alias("features"), F.lit(0).alias("label")))
    predicted = classify.logistic_regression(train, new)
    export_predictions(predicted, base + "/predictions")
    train.unpersist()
    return spark.read.schema("patient_id bigint, label int").option("header", True).csv(base + "/predictions")


def patient_feature_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(layout, patient_id, line): features as text whose lines can be traced to a patient.

    Writes a folder of text files for each layout, in patient order: ``id_label`` for labelled
    patients, and for new ones ``id`` and ``placeholder``, which has the label 1 in place of the
    id and the same patient on the same line. Every folder is read back and must be whole.
    """
    events, mortality, feature_map, holdout = tables(
        spark, data_dir, "patient_events", "mortality", "feature_map", "holdout_events")
    base = output_dir(spark, out_dir, "patient_feature_files")
    built = features.mixed_samples(events, mortality, feature_map)
    new = (holdout.select("patient_id").distinct().join(_new_patient_rows(holdout, feature_map, built["maxima"]), "patient_id", "left")
           .withColumn("features", F.coalesce("features", F.array().cast(built["samples"].schema["features"].dataType))))
    none = F.lit(None).cast("int")
    layouts = {"id_label": (built["samples"], svmlight_line("label", "features", 3, "id_label", label_as="double")),
               "id": (new, svmlight_line(none, "features", 3, "id")),
               "placeholder": (new, svmlight_line(none, "features", 6, "dummy"))}
    for layout, (rows, line) in layouts.items():
        rows.select("patient_id", line.alias("line")).write.mode("errorifexists").parquet(f"{base}/lines/layout={layout}")
    stored = spark.read.schema("patient_id bigint, line string, layout string").parquet(base + "/lines")
    for layout in layouts:
        lines = stored.where(F.col("layout") == layout)
        lines.orderBy("patient_id").select("line").write.mode("errorifexists").text(f"{base}/{layout}")
        back = spark.read.text(f"{base}/{layout}")
        if back.count() != lines.count():
            raise ValueError(f"{layout} did not read back whole")
    built["aggregated"].unpersist()
    return stored.select("layout", "patient_id", "line")


def similar_patients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` labelled patients with the most similar records to each new patient, and whether they died."""
    events, mortality, feature_map, holdout = tables(
        spark, data_dir, "patient_events", "mortality", "feature_map", "holdout_events")
    built = features.mixed_samples(events, mortality, feature_map)
    # Written once: the rows are counted and packed for the search, and the labels are joined later.
    base = output_dir(spark, None, "similar_patients")
    built["samples"].write.parquet(base + "/labelled")
    _new_patient_rows(holdout, feature_map, built["maxima"]).write.parquet(base + "/new")
    built["aggregated"].unpersist()
    labelled = spark.read.parquet(base + "/labelled")
    nearest = similar_rows(spark.read.parquet(base + "/new"), labelled, k)
    outcome = labelled.select(F.col("patient_id").alias("neighbour_id"), "label")
    return nearest.join(outcome, "neighbour_id").select("patient_id", "rank", "neighbour_id", "similarity", "label")


def online_risk_feedback(spark: SparkSession, data_dir: str, out_dir: str | None = None, eta: float = 0.01,
                         mu: float = 0.0) -> DataFrame:
    """Score each line of ``sample_lines`` as it streams in, then learn from its label.

    With the ``out_dir`` of an earlier run, only lines that have arrived since are taken.
    """
    base = output_dir(spark, out_dir, "risk_feedback")
    # A stream takes folders or patterns; this pattern fits a table that is a single file as well.
    lines = spark.readStream.schema("line string").parquet(f"{data_dir.rstrip('/')}/sample_lines.parque[t]")
    learn_from_stream(lines, base, eta, mu).awaitTermination()
    return scored_lines(spark, base)


def holdout_accuracy(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = SEED) -> DataFrame:
    """Accuracy of the new-patient recipe on a seeded patient hold-out of the labelled tables.

    Training patients give the mixed samples, the model and the feature maxima;
    held-out patients are windowed, aggregated, encoded and scaled with those
    maxima exactly as new patients are, then predicted. One row: test_rows,
    accuracy and the hold-out's majority-class share, the bar the recipe must
    clear.
    """
    events, mortality, feature_map = tables(spark, data_dir, "patient_events", "mortality", "feature_map")
    labels = cohorts.patient_labels(events, mortality)
    held = sampling.train_test_split(labels, test, seed).cache()
    train_ids = held.filter("split = 'train'").select("patient_id")
    test_ids = held.filter("split = 'test'").select("patient_id", "label")
    train_events = events.join(train_ids, "patient_id", "left_semi")
    built = features.mixed_samples(train_events, mortality.join(train_ids, "patient_id", "left_semi"), feature_map)
    windowed = cohorts.observation_window(events.join(test_ids, "patient_id", "left_semi"), mortality)
    aggregated = features.encode_features(features.mixed_features(windowed), feature_map)
    rows = features.sparse_rows(features.max_normalize(aggregated, built["maxima"], "feature_id"))
    new = (test_ids.join(rows, "patient_id", "left")
           .select("patient_id", "label",
                   F.coalesce("features", F.array().cast(rows.schema["features"].dataType)).alias("features")))
    pred = classify.logistic_regression(built["samples"], new)
    pairs = pred.select("patient_id", F.col("label").alias("prediction")).join(test_ids, "patient_id")
    m = metrics.classification_metrics(pairs).first()
    n = m["tp"] + m["fp"] + m["fn"] + m["tn"]
    majority = max(m["tp"] + m["fn"], m["tn"] + m["fp"]) / n if n else None
    return spark.createDataFrame([(int(n), m["accuracy"], majority)],
                                 "test_rows bigint, accuracy double, majority_share double")


def explain_mortality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each event code shifts the odds of death, by a logistic regression over all patients."""
    events, mortality = tables(spark, data_dir, "patient_events", "mortality")
    built = features.count_samples(events, mortality)
    return explain_model(built["samples"], built["vocabulary"], events)
