"""A quality score for texts from a short list of weighted rules.

Trees of a random forest are fitted on statistics of labelled texts. Each path from a
root to a node is a rule, a conjunction of thresholds. A logistic regression with a
lasso penalty then weighs the rules and drops most of them. What remains is compiled
into one Spark column, so scoring is a plain projection over the texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtrail.functions.expressions import sigmoid
from medtrail.llm.storage import stored

# (statistic, '<=' or '>', threshold)
Condition = tuple[str, str, float]


@dataclass(frozen=True)
class QualityModel:
    """Rules with their weights; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``_statistics`` of each whole text; null counts as empty.

    Shares are per character or per word, so they do not grow with the text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counted = docs.withColumn("_text", text).withColumn("_words", F.array_remove(F.split("_text", r"\s+"), ""))
    chars, words = F.greatest(F.length("_text"), F.lit(1)), F.greatest(F.size("_words"), F.lit(1))
    share = lambda pattern: F.regexp_count("_text", F.lit(pattern)) / chars
    statistics = F.struct(
        F.log1p(F.size("_words")).alias("log_words"),
        ((F.length("_text") - F.size("_words")) / words).alias("word_length"),
        (F.size(F.array_distinct("_words")) / words).alias("distinct_words"),
        share(r"\p{Lu}").alias("capitals"),
        share(r"[!-/:-@\[-`{-~]").alias("symbols"),
        share(r"[0-9]").alias("digits"),
        share(r"[.!?](?=\s|$)").alias("sentence_ends"),
        share(r"\n").alias("line_breaks"))
    return counted.withColumn("_statistics", statistics).drop("_text", "_words")


def _paths(tree: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """All paths from the root of a printed tree, each as its conditions."""
    found, path = set(), []
    for line in tree.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)
        if m:
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(m[2])], m[3], float(m[4])))]
            found.add(tuple(sorted({c for _, c in path})))
    return found


def _holds(rule: tuple[Condition, ...]) -> Column:
    out = F.lit(True)
    for name, side, bound in rule:
        value = F.col("_statistics")[name]
        out = out & (value <= bound if side == "<=" else value > bound)
    return out


def fit_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_labelled: int = 8000, trees: int = 12, depth: int = 3,
                      penalty: float = 0.002, seed: int = 11) -> QualityModel:
    """Learn rules from ``labels`` (``id_col`` and a 0/1 column).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id;
    this bound keeps the fit the same size whatever the corpus. Rows without a 0 or 1
    are ignored. Without labels of both kinds the score is the same for every text: the
    share of good labels, or one half.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id", F.lit(seed)), "_id", "label").limit(max_labelled))
    chosen = stored(chosen, "labelled")
    texts = docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("_body"))
    # The labelled ids are few by the bound above, so the texts need no shuffle.
    sample = text_statistics(texts.join(F.broadcast(chosen), F.col("_key") == F.col("_id")), "_body")
    sample = stored(sample.select("label", "_statistics"), "sample")
    count, good = sample.agg(F.count("*"), F.sum("label")).first()
    if not count or good in (0.0, float(count)):
        return QualityModel(0.0 if not count else 20.0 if good else -20.0, ())

    names = sample.schema["_statistics"].dataType.names
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
        sample.select("label", "_statistics.*")).select("label", "features").coalesce(4).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    vectors.unpersist()
    rules = sorted(set().union(*(_paths(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return QualityModel(0.0, ())
    columns = [f"r{i}" for i in range(len(rules))]
    hits = sample.select("label", *[_holds(r).cast("double").alias(c) for r, c in zip(rules, columns)])
    hits = VectorAssembler(inputCols=columns, outputCol="features").transform(hits).select("label", "features").coalesce(4).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=200).fit(hits)
    hits.unpersist()
    weights = lasso.coefficients.toArray()
    return QualityModel(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def quality_score(model: QualityModel) -> Column:
    """The score in 0..1 as a column over ``_statistics``."""
    total = F.lit(model.intercept)
    for rule, weight in model.rules:
        total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
    return sigmoid(total)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``, higher for better texts. Empty texts are scored too.

    Store the result before filtering on the score: Spark otherwise copies the statistics
    of the text into every rule of the filter. A column of this name is replaced.
    """
    scored = text_statistics(docs, text_col).withColumn("quality_score", quality_score(model))
    return scored.drop("_statistics")
