"""Readers for delimited text, code lists and SVMLight lines."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medtrail.sources.schemas import DATE_FORMAT, EVENT_SCHEMA, FEATURE_MAP_SCHEMA, MORTALITY_SCHEMA


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Typed scan of a delimited file or folder.

    Empty fields and fields that do not parse as their declared type become
    null; the row is kept. Dates are ``yyyy-MM-dd``.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", header)
            .option("mode", "PERMISSIVE")
            .option("dateFormat", DATE_FORMAT)
            .option("multiLine", False)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_event_tables(spark: SparkSession, events_path: str, mortality_path: str,
                      feature_map_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Events, mortality and the feature map from CSV with header lines."""
    return (read_delimited(spark, events_path, EVENT_SCHEMA, header=True),
            read_delimited(spark, mortality_path, MORTALITY_SCHEMA, header=True),
            read_delimited(spark, feature_map_path, FEATURE_MAP_SCHEMA, header=True))


def register_csv(spark: SparkSession, path: str, name: str | None = None) -> str:
    """Expose a CSV file with a header line as a SQL view; returns the view name.

    All fields stay text and keep the header's names and order, so positional
    loaders still find their columns. The name defaults to the file stem, and
    registering a name again replaces the earlier view.
    """
    view = name or posixpath.splitext(posixpath.basename(path.rstrip("/")))[0]
    df = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    df.createOrReplaceTempView(view)
    return view


def read_code_sets(codes: DataFrame) -> DataFrame:
    """Candidate code lists: (code_list, code) lower-cased, not trimmed, distinct."""
    return codes.select("code_list", F.lower("code").alias("code")).distinct()


def read_code_file(spark: SparkSession, path: str) -> DataFrame:
    """A text file with one code per line, lower-cased and distinct."""
    return spark.read.text(path).select(F.lower("value").alias("code")).distinct()


def parse_svmlight(lines: DataFrame, column: str = "line", layout: str = "label") -> DataFrame:
    """SVMLight lines ``label id:value ...`` as label and a sparse row.

    Tokens are split on white space and outer white space is ignored. Ids stay
    as written, 0 included; a label-only line gives an empty row. Other
    columns of ``lines`` are kept. With the layouts ``id_label`` and ``id`` the first
    token is returned as text in ``row_id``; without a label in the line it is null.
    """
    tokens = F.split(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""), r"\s+")
    lead = 2 if layout == "id_label" else 1
    pairs = F.transform(F.slice(tokens, lead + 1, F.greatest(F.size(tokens) - lead, F.lit(0))),
                        lambda t: F.struct(
                            F.split(t, ":").getItem(0).try_cast("int").alias("feature_id"),
                            F.split(t, ":").getItem(1).try_cast("double").alias("value")))
    keep = [c for c in lines.columns if c != column]
    label = F.lit(None).cast("double") if layout == "id" else tokens.getItem(lead - 1).try_cast("double")
    named = [tokens.getItem(0).alias("row_id")] if layout.startswith("id") else []
    return lines.select(*keep, *named, label.alias("label"), pairs.alias("features"))


def read_svmlight(spark: SparkSession, path: str, layout: str = "label") -> DataFrame:
    """SVMLight text files, one sample per line, as (label, features), with ``row_id`` where the layout has it."""
    return parse_svmlight(spark.read.text(path), "value", layout)
