"""Writers: SVMLight text, delimited files, predictions and the model store.

Writers never delete: each call writes a path that must not exist yet, so a
rerun goes to a new folder and earlier results stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medtrail.functions.expressions import round_half_up


# What stands before the pairs of a line: (row id, label), (label), (row id), or a dummy label 1.
LAYOUTS = ("id_label", "label", "id", "dummy")


def svmlight_line(label: Column | str, features: Column | str, precision: int = 6, layout: str = "label",
                  key: Column | str = "patient_id", label_as: str = "long") -> Column:
    """``label id:value ...`` with ids ascending and values rounded half up.

    ``layout`` is one of :data:`LAYOUTS`: with ``id_label`` and ``id`` the row's ``key``
    comes first, so that a line can be traced back to its patient; ``dummy`` writes the
    label 1 for rows whose outcome is unknown.

    The label prints as an integer, or with ``label_as="double"`` as ``1.0``; each value is rounded to ``precision``
    places (``floor(x * 10^p + 0.5) / 10^p``) and printed with exactly that
    many decimals. A row without pairs prints as the label alone.
    """
    label = F.col(label) if isinstance(label, str) else label
    features = F.col(features) if isinstance(features, str) else features
    pattern = f"%d:%.{precision}f"
    items = F.transform(F.array_sort(features),
                        lambda s: F.format_string(pattern, s["feature_id"], round_half_up(s["value"], precision)))
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    named = (F.col(key) if isinstance(key, str) else key).cast("string") if layout.startswith("id") else None
    outcome = F.lit("1") if layout == "dummy" else label.cast(label_as).cast("string")
    head = {"id": named, "id_label": F.concat_ws(" ", named, outcome) if named is not None else None}.get(layout, outcome)
    return F.when(F.size(items) > 0, F.concat_ws(" ", head, F.array_join(items, " "))).otherwise(head)


def format_svmlight(samples: DataFrame, precision: int = 6, key: str = "patient_id", layout: str = "label") -> DataFrame:
    """(patient_id, line) for samples with ``label`` and ``features``."""
    return samples.select(key, svmlight_line("label", "features", precision, layout, key).alias("line"))


def write_svmlight(samples: DataFrame, path: str, precision: int = 6, key: str = "patient_id",
                   layout: str = "label") -> None:
    """Write samples as SVMLight text files, lines in ascending ``key`` order.

    The global order comes from a range-partitioned sort, so each output file
    holds one contiguous key range and the files concatenate in order.
    """
    (format_svmlight(samples, precision, key, layout)
     .orderBy(key)
     .select("line")
     .write.mode("errorifexists").text(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    order_by: list[str] | None = None) -> None:
    """Store a table as delimited text, optionally in global order."""
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("errorifexists")
     .option("sep", sep).option("header", header).option("dateFormat", "yyyy-MM-dd").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def export_predictions(scored: DataFrame, path: str) -> None:
    """Write ``patient_id,label`` with a header, in patient order."""
    write_delimited(scored.select("patient_id", F.col("label").cast("int").alias("label")), path,
                    header=True, order_by=["patient_id"])


def save_models(weights: DataFrame, path: str) -> None:
    """Persist one or many linear models as a Parquet weight table.

    Rows are ``(model_id, feature_id, weight)``; the table is partitioned by
    ``model_id`` so loading one model reads only its folder.
    """
    cols = weights.columns
    if "model_id" not in cols:
        weights = weights.withColumn("model_id", F.lit(1))
    (weights.select(F.col("model_id").cast("int"), F.col("feature_id").cast("int"),
                    F.col("weight").cast("double"))
     .repartition("model_id")
     .write.mode("errorifexists").partitionBy("model_id").parquet(path))


def load_models(spark: SparkSession, path: str, model_ids: list[int] | None = None) -> DataFrame:
    """Weights ``(model_id, feature_id, weight)`` from the model store."""
    df = spark.read.parquet(path)
    if model_ids is not None:
        df = df.filter(F.col("model_id").isin(list(model_ids)))
    return df.select(F.col("model_id").cast("int"), "feature_id", "weight")
