"""Column expressions shared by the operators. All are built-in Spark SQL."""

from medtrail.functions.expressions import (
    category_of,
    parse_zoned_timestamp,
    round_half_up,
    sigmoid,
    uniform_draw,
    uniform_draw_sql,
)

__all__ = [
    "category_of",
    "parse_zoned_timestamp",
    "round_half_up",
    "sigmoid",
    "uniform_draw",
    "uniform_draw_sql",
]
