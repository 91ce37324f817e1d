"""Render each dialogue once from the side of every participant.

For each speaker of a dialogue the same turns are written with that speaker as
the assistant and everyone else as a named user. The loss mask covers only the
speaker's own words, so one dialogue of three people gives three samples.
Everything is a built-in DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# A zero-width space inside a marker keeps it readable but makes it plain text.
OPEN_TEXT, CLOSE_TEXT = "<​|im_start|>", "<​|im_end|>"


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text",
                        narrators: Sequence[str] = ("system",), turns_per_sample: int = 64) -> DataFrame:
    """One row per dialogue part and participant.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``n_own`` (turns of the
    speaker), ``rendered`` (the whole part as chat text) and ``mask``: an array of
    (start, end) character offsets of the speaker's own words in ``rendered``, from 0,
    end exclusive and including the closing marker.

    A dialogue is cut into parts by turn number, ``turns_per_sample`` numbers each,
    so that a record of any length never has to fit in one row. Every participant gets
    all parts, which in order make up the whole dialogue. ``narrators`` keep
    their role and get no sample of their own. Rows that repeat a turn exactly
    count once; different texts under one number follow each other in text order.
    A null text is empty, a null role is the participant ``unknown``. A row without
    a dialogue id or turn number is a dialogue of its own. Chat markers within texts
    are made harmless.
    """
    alone = F.col(conv_col).isNull() | F.col(turn_col).isNull()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    text = F.replace(F.replace(text, F.lit(OPEN), F.lit(OPEN_TEXT)), F.lit(CLOSE), F.lit(CLOSE_TEXT))
    role = F.coalesce(F.regexp_replace(F.col(role_col).cast("string"), r"\s+|[<>|]", "_"), F.lit("unknown"))
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.floor(F.col(turn_col) / turns_per_sample).alias("part"),
        F.when(alone, F.xxhash64(F.col(conv_col), F.col(turn_col), role, text)).alias("alone"),
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("said"))
    parts = rows.groupBy("conv_id", "part", "alone").agg(F.sort_array(F.collect_set("said")).alias("said"))
    kept_roles = F.array(*[F.lit(r) for r in narrators]).cast("array<string>")
    # Whoever speaks anywhere in the dialogue gets all its parts, also those in which they are silent.
    speakers = rows.select(F.col("conv_id").alias("_conv"), F.col("alone").alias("_alone"), F.col("said.role").alias("speaker"))
    speakers = speakers.where(~F.array_contains(kept_roles, F.col("speaker"))).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("alone").eqNullSafe(F.col("_alone")))

    own = lambda t: t["role"] == F.col("speaker")
    head = lambda t: F.concat(
        F.lit(OPEN),
        F.when(own(t), F.lit("assistant"))
        .when(F.array_contains(kept_roles, t["role"]), t["role"])
        .otherwise(F.concat(F.lit("user name="), t["role"])), F.lit("\n"))
    body = lambda t: F.concat(t["text"], F.lit(CLOSE))
    views = views.withColumn("pieces", F.transform("said", lambda t: F.struct(
        own(t).alias("own"), head(t).alias("head"), body(t).alias("body"))))
    # Running offset: (characters so far, spans so far).
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["head"]) + F.length(p["body"]) + 1).alias("at"),
            F.when(p["own"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(p["head"])).alias("start"),
                (acc["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    rendered = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return views.select("conv_id", "part", "speaker", F.size("said").alias("n_turns"),
                        F.size(F.filter("pieces", lambda p: p["own"])).alias("n_own"),
                        rendered.alias("rendered"), spans.alias("mask"))
