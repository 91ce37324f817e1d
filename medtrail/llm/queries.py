"""The jobs of this package over a folder of tables, each ``(spark, sf_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtrail.llm.chat_perspectives import rotate_perspectives
from medtrail.llm.license_scan import scan_licenses
from medtrail.llm.line_dedup import drop_repeated_lines
from medtrail.llm.main_text import extract_main_text
from medtrail.llm.mixing import mix_sources, topic_of
from medtrail.llm.near_duplicates import near_duplicate_groups
from medtrail.llm.quality_rules import fit_quality_rules, score_quality
from medtrail.llm.segment_sampling import sample_segmentations
from medtrail.llm.surrogates import replace_personal_data
from medtrail.llm.token_alignment import align_tokenizers
from medtrail.llm.top_k import top_inner_products
from medtrail.llm.vector_duplicates import vector_groups
from medtrail.session import read_table


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def chat_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every dialogue, rendered from the side of each participant."""
    return rotate_perspectives(read_table(spark, sf_dir, "conversations"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one to keep of each."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the links of each vector."""
    return vector_groups(read_table(spark, sf_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return top_inner_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document.

    A third of all documents, by a checksum of their id, is held out: their labels are
    never learned from, so they show how good the scores are.
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_rules(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def unrepeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_removed")


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return sample_segmentations(read_table(spark, sf_dir, "documents"))


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data replaced by made-up values."""
    docs = read_table(spark, sf_dir, "documents")
    return replace_personal_data(docs, key="documents").select("doc_id", "text", "n_replaced")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance of every document, and whether it is drawn, in a flatter mix of source, language and topic."""
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}
    return mix_sources(read_table(spark, sf_dir, "documents"), columns).select(
        "doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"), "tokens", "chance", "sampled")


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document.

    The groups of a document are given by their checksum, which is empty for one without tokens.
    """
    checksum = lambda groups: F.when(groups == "", groups).otherwise(F.sha2(groups, 256))
    documents, _ = align_tokenizers(read_table(spark, sf_dir, "documents"), keep=checksum)
    return documents.withColumnRenamed("groups", "groups_sha256")
