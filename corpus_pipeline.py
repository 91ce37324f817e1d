"""From raw documents to sampled training pieces, in five stages.

Each stage takes (spark, docs, sf_dir) and gives the next one its documents:

1. ``quality``: documents that the learned rules reject go.
2. ``lines``: lines that repeat an earlier line go, and documents left without any line.
3. ``near_duplicates``: one document of each group of near-duplicates stays.
4. ``mix``: documents are drawn so that sources, languages and topics have flatter shares.
5. ``pieces``: every document as two sampled segmentations into piece ids.

A null or empty text is scored like any other, so the rules decide whether it stays. Repeated
rows share one fate in every stage. Empty tables give empty results. Further columns stay as they are, whatever
their names, except ``n_removed``, which is in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtrail.llm.line_dedup import drop_repeated_lines
from medtrail.llm.mixing import mix_sources, topic_of
from medtrail.llm.near_duplicates import near_duplicate_groups
from medtrail.llm.quality_rules import fit_quality_rules, score_quality
from medtrail.llm.segment_sampling import sample_segmentations
from medtrail.llm.storage import stored
from medtrail.session import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of at least one half."""
    model = fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    # Stored before the filter, or Spark computes the text's statistics anew for each rule.
    scored = stored(score_quality(docs.select(F.struct("*").alias("_row")), model, "_row.text"), "scored")
    return scored.where("quality_score >= 0.5").select("_row.*")


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines. One that has nothing of its own goes."""
    left = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, which share 80% of their shingles or more."""
    repeated = stored(near_duplicate_groups(docs, min_percent=80).where("NOT kept").select("doc_id").distinct(), "repeated")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flatter shares of sources, languages and topics."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    columns = {"source": F.col("_row.source"), "lang": F.col("_row.lang"), "topic": topic_of(F.col("text"))}
    return mix_sources(rows, columns).where("sampled").select("_row.*")


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``rank``, ``pieces``, ``log_prob`` and ``log_inclusion`` of two segmentations each."""
    return sample_segmentations(docs)


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates), ("mix", mix), ("pieces", pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
