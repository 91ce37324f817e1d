"""Near-duplicate vectors through cross-polytope hashing, with exact link counts.

A vector is turned by three rounds of random signs and a fast Hadamard transform.
The largest coordinate, with its sign, names the nearest corner of the cross-polytope:
vectors at a small angle mostly share one of their few nearest corners. Corners form the
buckets, and more vectors take more corners a bucket, so that unrelated vectors never crowd
one. All members of a bucket are compared with each other inside tasks, which return only
what joins them. The links within a connected group are then counted block against block,
so pairs are never written out.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.llm.components import connected_components
from medtrail.llm.storage import stored
from medtrail.session import python_workers_import

BLOCK_ROWS = 1024
# Cosines of vectors in single precision are off by less than this.
ROUNDING = 1e-6


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    n, d = x.shape
    h = 1
    while h < d:
        x = x.reshape(n, d // (2 * h), 2, h)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(n, d)
        h *= 2
    return x / np.sqrt(d)


def corners_needed(n: int, dim: int, near: int, room: int) -> int:
    """Corners that name a bucket, so that ``n`` unrelated vectors put about ``room`` in each at most."""
    width = 1 << max(1, (dim - 1).bit_length())
    if width < 16 or n <= room:  # few corners: a further one would hardly part the vectors
        return 1
    return math.ceil(math.log(n / room) / math.log(2 * width / near))


def polytope_buckets(x: np.ndarray, tables: int, near: int, corners: int, seed: int) -> np.ndarray:
    """(rows, tables * near ** corners) bucket numbers of unit vectors.

    A bucket is a run of ``corners`` corners, each under its own rotation. A vector enters
    the buckets of all combinations of its ``near`` nearest corners.
    """
    n, dim = x.shape
    width = 1 << max(1, (dim - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dim] = x
    rng = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        choices = []
        for _ in range(corners):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice((-1.0, 1.0), width))
            nearest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :near]
            choices.append(2 * nearest + (np.take_along_axis(turned, nearest, 1) < 0))
        for places in itertools.product(range(nearest.shape[1]), repeat=corners):
            key = np.full(n, table, np.int64)
            for choice, place in zip(choices, places):
                key = key * 2 * width + choice[:, place]
            out.append(key)
    return np.stack(out, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long binary doubles as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _buckets(n: int, tables: int, near: int, room: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("unit").to_pylist()
            for size in {len(r) for r in rows}:  # vectors of another length never link
                at = [i for i, r in enumerate(rows) if len(r) == size]
                x = np.frombuffer(b"".join(rows[i] for i in at), np.float64).reshape(len(at), -1)
                keys = polytope_buckets(x, tables, near, corners_needed(n, x.shape[1], near, room), seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch.column("item").to_numpy()[at], keys.shape[1])),
                     pa.array(np.full(keys.size, size)), pa.array(keys.ravel())], names=["item", "size", "bucket"])
    return run


def _singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in single precision, which halves what the buckets move."""
    for batch in batches:
        short = [np.frombuffer(x, np.float64).astype(np.float32).tobytes() for x in batch.column("unit").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(short, pa.binary())], names=["item", "short"])


def _joined(min_cosine: float):
    """What joins the members of one cell: each with the first of its group, and the pairs too close to call."""
    def run(cell: pa.Table) -> pa.Table:
        item = cell.column("item").to_numpy()
        x = np.frombuffer(b"".join(cell.column("short").to_pylist()), np.float32).reshape(len(item), -1).astype(np.float64)
        found = []
        for start in range(0, len(item), 256):
            cosine = x[start:start + 256] @ x[start:].T
            a, b = np.nonzero(cosine >= min_cosine - ROUNDING)
            a, b, cosine = a[a < b], b[a < b], cosine[a[a < b], b[a < b]]
            found.append((a + start, b + start, cosine >= min_cosine + ROUNDING))
        a, b, sure = (np.concatenate(c) for c in zip(*found))
        group, was = np.arange(len(item)), None
        while was is None or (group != was).any():
            was = group.copy()
            np.minimum.at(group, a[sure], was[b[sure]])
            np.minimum.at(group, b[sure], was[a[sure]])
            group = group[group]
        led = np.flatnonzero(group != np.arange(len(item)))
        close = ~sure & (group[a] != group[b])
        return pa.table({"a": np.concatenate((item[led], item[a[close]])),
                         "b": np.concatenate((item[group[led]], item[b[close]])),
                         "sure": np.arange(len(led) + close.sum()) < len(led)})
    return run


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as unit vectors of doubles; those that cannot have a direction become null."""
    for batch in batches:
        out = []
        for row in batch.column("vector").to_pylist():
            x = None if row is None or None in row or not row else np.asarray(row, np.float64)
            if x is not None and np.isfinite(x).all() and (top := np.abs(x).max()) > 0:
                x = x / top
                out.append((x / np.sqrt(x @ x)).tobytes())
            else:
                out.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], names=["vec_id", "unit"])


def _linked(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = _matrix(batch.column("unit_a")), _matrix(batch.column("unit_b"))
                keep = pa.array(np.einsum("ij,ij->i", a, b) >= min_cosine)
                yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)],
                                                 names=["a", "b"])
    return run


def _block_counts(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left, right = (batch.column(c)[row].values for c in ("left", "right"))
                x, y = _matrix(left.field("unit")), _matrix(right.field("unit"))
                copies = right.field("copies").to_numpy().astype(np.float64)
                links = (x @ y.T >= min_cosine) @ copies
                yield pa.RecordBatch.from_arrays([left.field("item"), pa.array(links.astype(np.int64))],
                                                 names=["item", "links"])
    return run


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  min_cosine: float = 0.95, tables: int = 3, near: int = 3, room: int = 2 * BLOCK_ROWS,
                  seed: int = 7) -> DataFrame:
    """One row per vector with its links and its group.

    Vectors are linked when their cosine is at least ``min_cosine``. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    reachable, itself included) and ``kept`` (true for that smallest one). Vectors that
    are null, empty or zero or hold null or non-finite components link with nothing,
    and vectors of different length never link. Equal vectors are one item with a count
    of copies; every row counts as a vector, also one that repeats an id.

    Linked vectors meet when they share one of their ``near`` nearest corners in any of the
    ``tables``. ``room`` is how many unrelated vectors may share a bucket.
    """
    spark = vectors.sparkSession
    python_workers_import(spark)
    units = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
                   .mapInArrow(_units, "vec_id long, unit binary"), "units")
    items = stored(units.where("unit IS NOT NULL AND vec_id IS NOT NULL").groupBy("unit")
                   .agg(F.min("vec_id").alias("item"), F.count("*").alias("copies")), "items")
    members = stored(items.select("item", "unit").mapInArrow(
        _buckets(items.count(), tables, near, room, seed), "item long, size long, bucket long"), "members")
    # A bucket of more than two blocks is dealt out so that every two of its blocks meet in a cell.
    bucket = ["size", "bucket"]
    crowds = (members.groupBy(*bucket).agg(F.count("*").alias("count")).where("count > 1")
              .select(*bucket, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    block = F.pmod(F.xxhash64("item"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != block)
    cells = F.when(F.col("blocks") <= 2, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other)))
    placed = members.join(crowds, bucket).select("item", *bucket, F.explode(cells).alias("cell"))
    shorts = items.select("item", "unit").mapInArrow(_singles, "item long, short binary")
    joined = stored(placed.join(shorts, "item").groupBy(*bucket, "cell")
                    .applyInArrow(_joined(min_cosine), "a long, b long, sure boolean").distinct(), "joined")
    close = (joined.where("NOT sure").join(items.select(F.col("item").alias("a"), F.col("unit").alias("unit_a")), "a")
             .join(items.select(F.col("item").alias("b"), F.col("unit").alias("unit_b")), "b")
             .mapInArrow(_linked(min_cosine), "a long, b long"))
    labels = stored(connected_components(joined.where("sure").select("a", "b").union(close)), "labels")
    # Blocks of about BLOCK_ROWS vectors of one group, each met by every block of that group.
    sizes = labels.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = (labels.join(sizes, "component").join(items, "item")
              .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks"))))
    blocks = stored(placed.groupBy("component", "blocks", "block").agg(
        F.collect_list(F.struct("item", "unit", "copies")).alias("rows")), "blocks")
    left = blocks.select("component", F.col("rows").alias("left"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    right = blocks.select("component", "block", F.col("rows").alias("right"))
    counts = (left.join(right, ["component", "block"]).select("left", "right")
              .mapInArrow(_block_counts(min_cosine), "item long, links long")
              .groupBy("item").agg((F.sum("links") - 1).alias("links")))  # but for itself
    found = stored(items.join(labels, "item", "left").join(counts, "item", "left").select(
        "unit", F.coalesce("links", F.col("copies") - 1).alias("links"),
        F.coalesce("component", "item").alias("component")), "groups")
    component = F.coalesce("component", "vec_id")
    return units.join(found, "unit", "left").select(
        "vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
