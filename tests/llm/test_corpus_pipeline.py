"""The whole pipeline over the small tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_every_stage_keeps_its_promise(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() < before or name == "near_duplicates", name
        assert docs.select("doc_id").distinct().count() == docs.count(), name
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    samples = corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()
    assert {r.doc_id for r in samples} == ids and all(r.pieces for r in samples)


def test_copies_that_share_four_fifths_go(spark):
    words = [f"w{i}" for i in range(104)]
    copy = words[:-10] + [f"x{i}" for i in range(10)]  # 90 of 110 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, "else")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_odd_rows_and_clashing_columns(spark, sf001):
    schema = ("doc_id long, text string, lang string, source string, n_chars long, quality_score string, tokens string, "
              "sampled string, gone string, _id string")
    rows = [(i, text, None if i % 2 else "en", None, None, "q", "t", "s", "g", "i")
            for i, text in enumerate([None, "", " ", "one line\none line", "word " * 20_000, "a b c d e f g h\nx"] * 2)]
    for rows_in in (rows, []):
        docs = spark.createDataFrame(rows_in, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf001)
            assert docs.columns == [f.split()[0] for f in schema.split(", ")], name
            assert {r.quality_score + r.tokens + r.sampled + r.gone for r in docs.collect()} <= {"qtsg"}, name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() >= 0
