"""Global positions and running sums without a single-task window.

A window with no PARTITION BY runs in one task. Instead the rows are
range-partitioned on the sort key, numbered or summed inside each range, and
shifted by the totals of all earlier ranges. Those totals form a table with
one row per range (times the group count), which is what gets broadcast.
Keys must be unique within a group, so the order is total and positions are
reproducible. The range-partitioned rows are materialised once (cached) before
the local sums and the per-range totals read them, so both see the same range
of every row; a lost cached partition is rebuilt through the same shuffle,
hence the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _buckets(df: DataFrame, keys: list[Column], buckets: int | None) -> DataFrame:
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).withColumn("_bucket", F.spark_partition_id())


def running_sums(df: DataFrame, order_by: list[Column], sums: dict[str, Column],
                 partition_by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Add, for each name in ``sums``, the inclusive running sum in ``order_by`` order.

    ``partition_by`` restarts the sums per group; it must have few distinct
    values, because the per-range totals are broadcast once per group.
    """
    groups = list(partition_by or [])
    keys = [F.col(g) for g in groups] + list(order_by)
    staged = _buckets(df.select("*", *[c.alias(f"_s_{n}") for n, c in sums.items()]), keys, buckets).cache()
    staged.count()
    w_local = (Window.partitionBy("_bucket", *groups).orderBy(*order_by)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_s_{name}").over(w_local))
    totals = staged.groupBy("_bucket", *groups).agg(*[F.sum(f"_s_{n}").alias(f"_t_{n}") for n in sums])
    w_prev = (Window.partitionBy(*groups).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_bucket", *groups, *[
        F.coalesce(F.sum(f"_t_{n}").over(w_prev), F.lit(0)).alias(f"_o_{n}") for n in sums])
    out = local.join(F.broadcast(offsets), ["_bucket", *groups], "inner")
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in sums for p in ("s", "l", "o")]
    return out.drop(*drop)


def positions(df: DataFrame, order_by: list[Column], name: str = "position",
              partition_by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order_by`` order (per group)."""
    out = running_sums(df, order_by, {name: F.lit(1).cast("long")}, partition_by, buckets)
    return out.withColumn(name, F.col(name) - 1)
