"""Exact nearest vectors by inner product, with the three-phase uniform threshold method.

The coordinates are cut into slices, and each slice has its own list of partial scores.

1. Every block of vectors looks up the best few entries of each list and reports their best
   totals. The k-th best of all these totals is one that the answer must reach.
2. A vector that reaches this total has at least its even share of it in some slice. The
   share goes out with the queries, and each block takes the entries above it.
3. Entries that can still reach the total get their missing slices. A block reports no more
   than its k best, and only those that do reach it.

Queries meet the vectors block against block, so no task holds a whole table. All joins are
merge joins: stored blocks can be tens of times smaller on disk than in memory, so Spark would
take them for small tables and send them whole through the driver. The pruning
happens where the blocks meet: phase 1 leaves k numbers for each query and block of vectors,
and phases 2 and 3 little more than the answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medtrail.llm.storage import stored
from medtrail.session import python_workers_import

BLOCK_ROWS, QUERY_ROWS = 2048, 512


def _codes(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.column("vector").to_pylist():
                x = None if row is None or None in row else np.asarray(row, np.float64)
                out.append(np.floor(scale * x).tobytes() if x is not None and np.isfinite(x).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], names=["vec_id", "codes"])
    return run


def _matrix(rows: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(rows.field("codes").to_pylist()), np.float64).reshape(len(rows), -1)


def _meeting(slices: int, find: Callable[[pa.Array, np.ndarray, np.ndarray, list[np.ndarray]], pa.RecordBatch]):
    """What ``find`` takes from each pair of blocks.

    It gets the queries, their ids, the ids of the vectors and for each slice the partial
    scores (queries x vectors), in which a query's own row is minus infinity.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                queries, rows = (batch.column(c)[row].values for c in ("queries", "vectors"))
                q_ids, x_ids = (r.field("vec_id").to_numpy() for r in (queries, rows))
                lists = [a @ b.T for a, b in zip(*(np.array_split(_matrix(r), slices, 1) for r in (queries, rows)))]
                own = q_ids[:, None] == x_ids[None, :]
                for parts in lists:
                    parts[own] = -np.inf
                yield find(queries, q_ids, x_ids, lists)
    return run


def _best_totals(k: int):
    """Phase 1: each query's ``k`` best totals among the heads of its lists, and the lowest part of each list."""
    def find(_: pa.Array, q_ids: np.ndarray, x_ids: np.ndarray, lists: list[np.ndarray]) -> pa.RecordBatch:
        n = min(k, len(x_ids))
        heads = np.sort(np.hstack([np.argpartition(-parts, n - 1, axis=1)[:, :n] for parts in lists]), axis=1)
        totals = sum(np.take_along_axis(parts, heads, 1) for parts in lists)
        totals[:, 1:][heads[:, 1:] == heads[:, :-1]] = -np.inf  # listed in several slices
        totals = -np.sort(-totals, axis=1)[:, :k]
        lows = np.stack([np.where(np.isfinite(parts), parts, np.inf).min(axis=1) for parts in lists], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(q_ids), pa.array(list(totals)), pa.array(list(lows))], names=["query_id", "totals", "lows"])
    return find


def _winners(k: int):
    """Phases 2 and 3: each query's ``k`` best vectors of the block among those that reach its total."""
    def find(queries: pa.Array, q_ids: np.ndarray, x_ids: np.ndarray, lists: list[np.ndarray]) -> pa.RecordBatch:
        cutoffs, reach = np.array(queries.field("cutoffs").to_pylist(), np.float64), queries.field("reach").to_numpy()
        listed = np.any([parts >= cutoffs[:, s, None] for s, parts in enumerate(lists)], axis=0)
        i, j = np.nonzero(listed)
        # An unknown part is below its cutoff.
        most = sum(np.maximum(parts[i, j], cutoffs[i, s]) for s, parts in enumerate(lists))
        i, j = i[most >= reach[i]], j[most >= reach[i]]
        scores = sum(parts[i, j] for parts in lists)
        enough = np.isfinite(scores) & (scores >= reach[i])
        i, j, scores = i[enough], j[enough], scores[enough]
        order = np.lexsort((x_ids[j], -scores, i))
        i, j, scores = i[order], j[order], scores[order]
        first = np.arange(len(i)) - np.searchsorted(i, i) < k
        return pa.RecordBatch.from_arrays([pa.array(q_ids[i[first]]), pa.array(x_ids[j[first]]), pa.array(scores[first])],
                                          names=["query_id", "vec_id", "score"])
    return find


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, scale: int = 256, slices: int = 2) -> DataFrame:
    """The ``k`` best partners of every query row among all other rows.

    Each component x counts as the whole number floor(``scale`` * x), and the score is the
    inner product. ``is_query`` marks the query rows by their id column. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query with fewer partners has fewer rows. Vectors that are null or
    hold null or non-finite components take no part, and vectors of different length do
    not meet. Rows that repeat an id count once, with the smallest of their vectors.
    Scores are exact up to 2^53.
    """
    spark = vectors.sparkSession
    python_workers_import(spark)
    ids = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    coded = ids.mapInArrow(_codes(scale), "vec_id long, codes binary").where("vec_id IS NOT NULL AND codes IS NOT NULL")
    coded = stored(coded.groupBy("vec_id").agg(F.min("codes").alias("codes"))
                   .withColumn("width", F.length("codes")), "codes")
    asked = coded.withColumnRenamed("vec_id", id_col).where(is_query).withColumnRenamed(id_col, "vec_id")
    blocks = -(-max(1, coded.count()) // BLOCK_ROWS)
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    packed = stored(coded.groupBy("width", place(blocks).alias("block"))
                    .agg(F.collect_list(F.struct("vec_id", "codes")).alias("vectors")), "blocks")
    query_blocks = -(-max(1, asked.count()) // QUERY_ROWS)

    def meet(queries: DataFrame, find, schema: str) -> DataFrame:
        """The findings of all pairs of a query block and a vector block."""
        columns = [c for c in queries.columns if c != "width"]
        grouped = queries.groupBy("width", place(query_blocks).alias("part")).agg(F.collect_list(F.struct(*columns)).alias("queries"))
        every_block = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
        sent = grouped.select("width", "queries", F.explode(every_block).alias("block"))
        return sent.join(packed.hint("merge"), ["width", "block"]).select("queries", "vectors").mapInArrow(_meeting(slices, find), schema)

    # Phase 1: a total to reach. Parts are counted from the lowest of their list, so none is negative.
    heads = stored(meet(asked, _best_totals(k), "query_id long, totals array<double>, lows array<double>"), "heads")
    bases = heads.groupBy("query_id").agg(F.array(*[F.min(F.col("lows")[s]) for s in range(slices)]).alias("bases"))
    best = Window.partitionBy("query_id").orderBy(F.col("total").desc())
    reach = (heads.select("query_id", F.explode("totals").alias("total")).withColumn("place", F.row_number().over(best))
             .where(F.col("place") <= k).groupBy("query_id").agg(F.min("total").alias("reach"), F.count("*").alias("n")))
    reach = reach.select("query_id", F.when(F.col("n") == k, F.col("reach")).otherwise(float("-inf")).alias("reach"))

    # Phases 2 and 3: the even share of that total above the bases, and all that reaches the total.
    above = F.col("reach") - F.aggregate("bases", F.lit(0.0), lambda total, base: total + base)
    share = F.when(F.col("reach") > float("-inf"), F.floor(above / slices).cast("double")).otherwise(0.0)
    cuts = bases.join(reach.hint("merge"), "query_id").withColumn("share", share).select(
        F.col("query_id").alias("vec_id"), "reach", F.transform("bases", lambda base: base + F.col("share")).alias("cutoffs"))
    scored = meet(asked.join(stored(cuts, "cuts").hint("merge"), "vec_id"), _winners(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))
