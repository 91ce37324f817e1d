"""Near-duplicate documents through HyperMinHash sketches, confirmed on full shingle sets.

Each document's distinct word shingles are hashed into 256 registers. A register
keeps the smallest hash of its share in 16 bits: the count of leading zeros and the
ten bits after the first one. Runs of neighbouring filled registers form the band
keys that bring similar documents together. Candidate pairs are first judged by the
share of equal registers, corrected for registers that agree by chance, and the
rest is confirmed on the whole shingle sets.

Documents with equal shingle sets are one item from the start, so a text copied a
million times costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.llm.components import bucket_components
from medtrail.llm.shingles import _PLACE_CODES, mix, shingle_sets
from medtrail.llm.storage import stored
from medtrail.session import python_workers_import

REGISTERS = 256
MANTISSA_BITS = 10
# A band key covers some filled registers in a row and starts in each of 32 groups of
# registers. Sets with a similarity of 0.85 differ in at most 3 of 20 elements, so runs
# of 5 without a difference exist; at 0.8 they differ in 4 of 20, which leaves runs of 4. In sets of a few elements two of them may share a
# register, so those add a shorter run from every register.
BAND_GROUP = 8
SHORT_RUN, SHORT_SET = 3, 12

# Differences from a hub that an item is looked up by. Linked items that are not linked
# with the hub share at least a third of theirs.
DIFFERENCES = 24
_NO_KEY = (1 << 64) - 1

SIGNATURE = ("doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>")


def hyper_registers(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text * 256 + register, 16-bit code) of all filled registers of ascending shingle sets."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    slots = text * REGISTERS + (values >> np.uint64(56)).astype(np.int64)
    first = np.ones(len(slots), bool)
    first[1:] = slots[1:] != slots[:-1]
    rest = (values[first] << np.uint64(8)) >> np.uint64(11)  # 53 bits, exact as a double
    _, length = np.frexp(rest.astype(np.float64))
    length = length.astype(np.int64)
    mantissa = np.where(length > MANTISSA_BITS, rest >> np.maximum(length - 1 - MANTISSA_BITS, 0).astype(np.uint64),
                        rest << np.maximum(MANTISSA_BITS + 1 - length, 0).astype(np.uint64)).astype(np.int64)
    code = ((53 - length) << MANTISSA_BITS) + (mantissa & ((1 << MANTISSA_BITS) - 1)) + 1
    return slots[first], code.astype(np.uint16)


def band_run(percent: int) -> int:
    """Equal registers in a row that sets sharing ``percent`` percent have between two differences."""
    return max(1, min(5, percent // max(1, 100 - percent)))


def band_keys(slots: np.ndarray, codes: np.ndarray, n: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of all band keys: hashes of runs of ``band`` filled registers, in a circle."""
    starts = np.searchsorted(slots, np.arange(n + 1) * REGISTERS)
    text, group = slots // REGISTERS, slots // BAND_GROUP
    filled = np.diff(starts)[text]
    parts = mix((slots % REGISTERS).astype(np.uint64) << np.uint64(16) | codes.astype(np.uint64))
    opens = np.ones(len(slots), bool)
    opens[1:] = group[1:] != group[:-1]
    texts, keys = [], []
    for run, chosen in ((band, opens), (min(SHORT_RUN, band), filled <= SHORT_SET)):
        at = np.flatnonzero(chosen)
        begin, around = starts[text[at]], filled[at]
        key = np.full(len(at), run, np.uint64)
        for k in range(run):
            key += parts[begin + (at - begin + k) % around] * _PLACE_CODES[k]
        texts.append(text[at])
        keys.append(mix(key))
    return np.concatenate(texts), np.concatenate(keys)


def chance_agreement(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """How often registers of unrelated sets of these sizes hold the same code."""
    a, b = (np.maximum(n, 1)[:, None] / REGISTERS for n in (n_a, n_b))
    high = 2.0 ** -np.arange(0, 53)[None, :]
    mass = np.exp(-(a + b) * high / 2) - np.exp(-(a + b) * high)
    filled = (1 - np.exp(-a)) * (1 - np.exp(-b))
    return ((a * b / (a + b) * mass * high / 2 ** (MANTISSA_BITS + 1)).sum(axis=1, keepdims=True) / filled)[:, 0]


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(similarity, filled registers) of rows of registers, corrected for chance."""
    filled = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1) / np.maximum(filled, 1)
    chance = chance_agreement(n_a, n_b)
    return (equal - chance) / (1 - chance), filled


def _int64(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _signatures(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values, offsets in shingle_sets(batch.column(1), width):
                n = len(offsets) - 1
                slots, codes = hyper_registers(values, offsets)
                table = np.zeros(n * REGISTERS, np.uint16)
                table[slots] = codes
                text, keys = band_keys(slots, codes, n, band_run(percent))
                keys = keys[np.argsort(text, kind="stable")]
                ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n))))
                sums = []
                for salt in (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)):
                    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(values ^ salt), dtype=np.uint64)))
                    sums.append(total[offsets[1:]] - total[offsets[:-1]])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, n), _int64(np.diff(offsets)), _int64(sums[0]), _int64(sums[1]),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * REGISTERS), n, [None, pa.py_buffer(table)]).cast(pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), _int64(keys))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"])
                done += n
    return run


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values, offsets in shingle_sets(batch.column(1), width):
                n = len(offsets) - 1
                raw = [values[offsets[i]:offsets[i + 1]].tobytes() for i in range(n)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, n), pa.array(raw, pa.binary())],
                                                 names=["item", "shingles"])
                done += n
    return run


def _likely(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for c in ("registers_a", "registers_b"))
                n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                similar, filled = estimated_similarity(a, b, n_a, n_b)
                share = percent / 100
                # Five standard deviations below the bound, so that no true link is turned away.
                keep = similar >= share - 5 * np.sqrt(share * (1 - share) / np.maximum(filled, 1))
                yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(keep)),
                                                  batch.column("b").filter(pa.array(keep))], names=["a", "b"])
    return run


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys for what sets an item apart from its hub: the hub and one differing register.

    Of all differing registers those with the smallest keys are taken, which are mostly
    the same for items that differ from the hub in the same way.
    """
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_item", "registers_hub"))
            hub = mix(batch.column("hub").to_numpy().astype(np.uint64))[:, None]
            keys = mix(hub ^ (np.arange(REGISTERS, dtype=np.uint64)[None, :] << np.uint64(16) | a))
            keys[a == b] = np.uint64(_NO_KEY)
            keys = np.partition(keys, DIFFERENCES, axis=1)[:, :DIFFERENCES]
            row, column = np.nonzero(keys != _NO_KEY)
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(row)), _int64(keys[row, column])],
                                             names=["item", "bucket"])


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b"))):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate((a, b)))
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(keep)),
                                              batch.column("b").filter(pa.array(keep))], names=["a", "b"])
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, min_percent: int = 85) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Two documents are linked when their sets of distinct ``width``-word shingles share
    at least ``min_percent`` percent of their union. Returns ``doc_id``, ``n_shingles``
    (set size), ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (true for that smallest document). A text with fewer words is one
    shingle; null, empty and blank texts have none and link with nothing. Rows with one
    id are one document for links, and each gets its own result row.
    """
    spark = docs.sparkSession
    python_workers_import(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signatures = stored(texts.mapInArrow(_signatures(width, min_percent), SIGNATURE), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(signatures.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("item"))
                     .where("item IS NOT NULL"), "classes")
    first = signatures.join(classes.select("item"), F.col("doc_id") == F.col("item"))
    members = first.select("item", F.explode(F.array_distinct("bands")).alias("bucket"))
    sketches = signatures.select("doc_id", "n_shingles", "registers")

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("registers").alias(f"registers_{name}"))

    def verify(pairs: DataFrame) -> DataFrame:
        likely = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                        .mapInArrow(_likely(min_percent), "a long, b long").distinct(), "likely")
        needed = stored(likely.select(F.col("a").alias("item")).union(likely.select("b")).distinct(), "needed")
        sets = stored(texts.join(needed, F.col("doc_id") == F.col("item")).select("item", "text")
                      .mapInArrow(_set_rows(width), "item long, shingles binary"), "sets")
        return (likely.join(sets.select(F.col("item").alias("a"), F.col("shingles").alias("shingles_a")), "a")
                .join(sets.select(F.col("item").alias("b"), F.col("shingles").alias("shingles_b")), "b")
                .mapInArrow(_confirmed(min_percent), "a long, b long").distinct())

    def refine(stars: DataFrame) -> DataFrame:
        return (stars.join(side("item"), "item").join(side("hub"), "hub")
                .mapInArrow(_differences, "item long, bucket long").distinct())

    labels = bucket_components(members, verify, refine)
    grouped = stored(classes.join(labels, "item", "left").select(
        *same, F.coalesce("component", "item").alias("component")), "groups")
    component = F.coalesce("component", "doc_id")
    return signatures.select("doc_id", *same).join(grouped, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
