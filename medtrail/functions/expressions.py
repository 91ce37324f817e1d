"""Scalar column expressions.

Everything here compiles to JVM expressions inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event code prefixes that define the three event categories.
CATEGORIES = ("DIAG", "DRUG", "LAB")

# yyyy-MM-ddTHH:mm:ss followed by Z, +HH:MM, -HH:MM or -HHMM.
ZONED_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}|-\d{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform_draw(seed: int | str, *keys: Column | str) -> Column:
    """A pseudo-uniform number in [0, 1) fixed by the seed and the keys.

    The first 32 bits of ``md5('seed:key1:key2...')``, divided by 2^32. It
    depends on nothing but its inputs, so a row gets the same draw under any
    partitioning, on a rerun, and in any engine with md5.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def uniform_draw_sql(seed: int | str, *keys: str) -> str:
    """The same draw as DuckDB SQL text, over column names ``keys``."""
    parts = " || ':' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(('0x' || substr(md5({parts}), 1, 8)) AS BIGINT) / 4294967296.0)"


def round_half_up(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero for non-negative input."""
    scale = float(10 ** places)
    return F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def sigmoid(z: Column | str) -> Column:
    """1 / (1 + exp(-z)) without overflow for any finite margin."""
    z = _col(z)
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(
        F.exp(z) / (F.lit(1.0) + F.exp(z)))


def category_of(event_id: Column | str) -> Column:
    """'DIAG', 'DRUG' or 'LAB' from the case-sensitive code prefix, else null."""
    e = _col(event_id)
    out = F.lit(None).cast("string")
    for prefix in reversed(CATEGORIES):
        out = F.when(e.startswith(prefix), F.lit(prefix)).otherwise(out)
    return out


def parse_zoned_timestamp(text: Column | str) -> Column:
    """An ISO date-time with zone as an instant; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(ZONED_TIMESTAMP_PATTERN), t.try_cast("timestamp"))
