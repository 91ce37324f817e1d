"""Mix sources to target shares by iterative proportional fitting.

Tokens are summed for each combination of the mixing columns. The sums are then scaled,
one column after the other, until every column's totals meet their targets (raking).
The scale of a combination, over the largest scale that was fitted, is the chance at which its
documents are kept. Everything is a built-in DataFrame operation, and only sums for
combinations are iterated, never documents.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtrail.functions.expressions import uniform_draw
from medtrail.llm.storage import stored

# Tasks for each step over the combinations of mixing values, which are few against the documents.
CELL_TASKS = 8
# What a text is about, by its wording; the first match counts.
TOPICS = (
    ("legal", r"(?i)licen[cs]e|copyright|warranty"),
    ("accounts", r"(?i)@\w|password|token"),
)


def topic_of(text: Column) -> Column:
    """The topic of a text by :data:`TOPICS`, else ``general``."""
    out = F.lit("general")
    for name, pattern in reversed(TOPICS):
        out = F.when(text.rlike(pattern), name).otherwise(out)
    return out


def tempered_targets(cells: DataFrame, column: str, power: float = 0.7) -> DataFrame:
    """``column`` and ``share``: each value's share of tokens raised to ``power``, which lifts small values."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], max_gain: float = 3.0, tolerance: float = 1e-3,
         max_rounds: int = 25) -> DataFrame:
    """``cells`` with ``gain``, by which tokens are scaled so that column totals meet ``targets``.

    ``cells`` has one row for each combination of the target columns and its ``tokens``.
    Each target has the column and a ``share``; shares are relative and count among the
    values that occur. A value without a share gets none. Gains stop at ``max_gain``, and
    fitting ends when every total is within ``tolerance`` of its target or no longer moves. If
    totals still miss their targets then, a warning says by how much.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    goals = {column: f"goal_{i}" for i, column in enumerate(targets)}
    for column, wanted in targets.items():
        present = cells.select(column).distinct().join(wanted.groupBy(column).agg(F.sum("share").alias("share")), column, "left")
        whole = present.agg(F.sum("share")).first()[0] or 1.0
        goal = present.select(column, (F.coalesce("share", F.lit(0.0)) / whole * total).alias(goals[column]))
        cells = stored(cells.join(goal, column).coalesce(CELL_TASKS), "cells")
    cells, missed = cells.withColumn("gain", F.lit(1.0)), 0.0
    for _ in range(max_rounds):
        cells = cells.withColumns({"was": F.col("gain"), "missed": F.lit(0.0)})
        for column, goal in goals.items():
            # One small plan a column: a plan over all columns would read the cells again for each use.
            now = F.sum(F.col("tokens") * F.col("gain"))
            factor = cells.groupBy(column).agg(F.when(now > 0, F.max(goal) / now).otherwise(0.0).alias("factor"))
            off = F.when(F.col("factor") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0)
            cells = stored(cells.join(factor.hint("merge"), column).withColumns({
                "gain": F.least(F.col("gain") * F.col("factor"), F.lit(max_gain)), "missed": F.greatest("missed", off)}).drop("factor").coalesce(CELL_TASKS), "cells")
        moved, missed = cells.agg(F.max(F.abs(F.col("gain") - F.col("was")) / F.greatest("was", F.lit(1e-9))), F.max("missed")).first()
        cells, missed = cells.drop("was", "missed"), missed or 0.0
        if moved is None or moved < tolerance:
            break
    if missed > 10 * tolerance:
        warnings.warn(f"the mix misses its targets by up to {missed:.1%}", stacklevel=2)
    return cells.drop(*goals.values())


def mix_sources(docs: DataFrame, columns: dict[str, Column], id_col: str = "doc_id", text_col: str = "text",
                targets: dict[str, DataFrame] | None = None, max_gain: float = 3.0, seed: int = 29) -> DataFrame:
    """``docs`` with ``tokens``, ``chance`` of being kept, and ``sampled``.

    ``columns`` names the mixing columns and how to compute them; without ``targets`` each
    is flattened by :func:`tempered_targets`. A null value is a value of its own. Tokens are
    words parted by spaces, at least one a document, so empty texts are sampled too. The
    draw depends on the id alone: repeated rows are kept or left together. Columns of ``docs``
    named like a result are replaced by it.
    """
    words = F.greatest(F.size(F.split(F.coalesce(F.col(text_col), F.lit("")), " ")), F.lit(1)).cast("long")
    named = {f"_mix_{name}": F.coalesce(column.cast("string"), F.lit("\u0000none")) for name, column in columns.items()}
    rows = docs.withColumns({**named, "_tokens": words})
    cells = stored(rows.groupBy(*named).agg(F.sum("_tokens").alias("tokens")), "cells")
    goals = {f"_mix_{name}": (targets or {}).get(name) for name in columns}
    goals = {c: tempered_targets(cells, c) if t is None else
             t.select(F.coalesce(F.col(c[5:]).cast("string"), F.lit("\u0000none")).alias(c), "share") for c, t in goals.items()}
    gains = rake(cells, goals, max_gain).drop("tokens").withColumnRenamed("gain", "_gain")
    largest = gains.agg(F.max("_gain")).first()[0] or 1.0
    kept = rows.join(gains, list(named), "left").withColumn("chance", F.col("_gain") / largest)
    return (kept.withColumn("sampled", uniform_draw(seed, F.coalesce(F.col(id_col).cast("string"), F.lit(""))) < F.col("chance"))
            .withColumn("tokens", F.col("_tokens")).drop("_tokens", "_gain", *named))
