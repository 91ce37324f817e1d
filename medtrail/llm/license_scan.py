"""Find licence phrases and notices in whole texts by voting along diagonals.

Every run of three consecutive words of a text is hashed and joined to the same
runs of a short list of templates. A hit at word ``i`` of the text and word ``j``
of the template votes for the diagonal ``i - j``: the place where the template
would start. A phrase stands where all of its runs vote for one diagonal. A
longer notice may have words added or removed, so neighbouring diagonals are
merged and the notice counts when enough of its runs were seen in a short span.

Everything is a built-in DataFrame operation; only the templates, a fixed list
given by the caller, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Letters a-z, digits and everything beyond ASCII form words; the rest of ASCII parts them.
GAP_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3

# Phrases that name a licence wherever their words stand in a row: (words, label).
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# Sentences of common licence notices; they may be slightly altered: (words, label).
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("released under the mit license", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
)


def license_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null text has none.

    The Kelvin sign is the one letter beyond ASCII whose lower case is a lone
    ASCII letter, so it is exchanged first and stays apart from ``k``.
    """
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(plain), GAP_PATTERN), "")


def _grams(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run of three words: keys, ``pos`` (from 0), the words and their hash."""
    rest = F.lit(1 << 30)
    runs = F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), rest).alias("b"),
                        F.slice("words", F.lit(3), rest).alias("c"))
    rows = df.select(*keys, F.posexplode(runs).alias("pos", "gram"))
    rows = rows.select(*keys, "pos", F.col("gram.a").alias("a"), F.col("gram.b").alias("b"),
                       F.col("gram.c").alias("c"))
    return rows.where(F.col("c").isNotNull()).withColumn("gram_hash", F.xxhash64("a", "b", "c"))


def _templates(spark: SparkSession, phrases: Sequence[tuple[str, str]],
               notices: Sequence[tuple[str, str]]) -> DataFrame:
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases, *notices])]
    for _, text, _, _ in rows:
        if len(text.split()) < GRAM:
            raise ValueError(f"a template needs at least {GRAM} words: {text!r}")
    listed = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                 F.lit(phrase).alias("phrase")) for i, text, label, phrase in rows])))
    return listed.withColumn("words", license_words(F.col("text")))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES,
                  slack: int = 4, min_coverage: float = 0.6) -> DataFrame:
    """One row per place where a template stands.

    Returns ``id_col``, ``template``, ``label``, ``phrase`` (true for an exact
    phrase), ``first_word``, ``end_word`` (exclusive) and ``coverage``, the share
    of the template's runs that were found. Diagonals at most ``slack`` words apart
    belong to one place. Null or empty texts and texts of fewer than three words
    have no rows; repeated rows of one document do not count twice.
    """
    spark = docs.sparkSession
    templates = _templates(spark, phrases, notices)
    runs = _grams(templates, ["template", "label", "phrase"]).select(
        "template", "label", "phrase", F.col("pos").alias("tpos"), "gram_hash",
        F.col("a").alias("ta"), F.col("b").alias("tb"), F.col("c").alias("tc"))
    sizes = templates.select("template", (F.size("words") - GRAM + 1).alias("n_grams"))
    words = docs.select(F.col(id_col).alias("_id"), license_words(F.col(text_col)).alias("words"))
    hits = _grams(words, ["_id"]).join(F.broadcast(runs), "gram_hash")
    same = (F.col("a") == F.col("ta")) & (F.col("b") == F.col("tb")) & (F.col("c") == F.col("tc"))
    diagonals = (hits.groupBy("_id", "template", "label", "phrase", (F.col("pos") - F.col("tpos")).alias("diagonal"))
                 .agg(F.collect_set(F.when(same, F.col("tpos"))).alias("seen"))
                 .where(F.size("seen") > 0)
                 .join(F.broadcast(sizes), "template"))
    along = Window.partitionBy("_id", "template").orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True))
    places = (diagonals.withColumn("place", F.sum(apart.cast("int")).over(along))
              .groupBy("_id", "template", "label", "phrase", "n_grams", "place")
              .agg(F.min(F.col("diagonal") + F.array_min("seen")).alias("first_word"),
                   (F.max(F.col("diagonal") + F.array_max("seen")) + GRAM).alias("end_word"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("found")))
    coverage = F.col("found") / F.col("n_grams")
    short_span = F.col("end_word") - F.col("first_word") <= F.col("n_grams") + GRAM - 1 + 2 * slack
    return places.where(F.when(F.col("phrase"), F.col("found") == F.col("n_grams"))
                        .otherwise((coverage >= min_coverage) & short_span)).select(
        F.col("_id").alias(id_col), "template", "label", "phrase", "first_word", "end_word",
        coverage.alias("coverage"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document with its licence phrases and labels.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of exact phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of a phrase, else
    null), ``base_labels`` and ``labels`` (distinct, sorted, comma-joined; empty when
    none) and ``score`` (the best coverage of any template, 0 when none). Null texts
    count as empty. Rows that repeat a document id share the findings of that id.
    Options are those of :func:`license_spans`.
    """
    found = license_spans(docs, id_col, text_col, **options).groupBy(F.col(id_col).alias("_id")).agg(
        F.sum(F.col("phrase").cast("long")).alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"))
    counted = docs.select(F.col(id_col).alias("doc_id"),
                          F.size(license_words(F.col(text_col))).cast("long").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
