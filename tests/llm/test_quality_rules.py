"""Rules learned on some labelled texts must sort others, and empty input must not fail."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from medtrail.llm.quality_rules import fit_quality_rules, score_quality
from medtrail.llm.queries import document_quality

DOCS, LABELS = "doc_id long, text string, quality_score int", "doc_id long, quality int"


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_quality(spark, data).cache()
    assert scored.count() == spark.read.parquet(f"{data}/documents.parquet").count()
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    labels = spark.read.parquet(f"{data}/labels.parquet").where("quality IS NOT NULL")
    held = scored.where("held_out").join(labels, "doc_id")
    right, majority = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg("quality")).first()
    assert right > 0.97 > majority


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (3, "word " * 50000, 5)], DOCS)
    for labels in ([], [(1, 1)], [(1, None), (2, 7)]):
        model = fit_quality_rules(docs, spark.createDataFrame(labels, LABELS))
        rows = score_quality(docs, model).collect()
        assert len(rows) == 4 and all(0 <= r.quality_score <= 1 for r in rows)
    assert score_quality(spark.createDataFrame([], DOCS), model).count() == 0
