"""Passages of a text that repeat themselves back to back, such as a looping sentence.

A run is a stretch of words in which each word equals the one a period earlier and that
cannot be extended. Runs come from the tree of LCP intervals: all places where the same
words follow, nested by how many words they share. The tree is visited from the bottom
up. Each interval keeps its places in order, each with the class of the word to its left. When two
children of an interval meet, the neighbours among their places share exactly the
interval's words. If their left words differ as well, the pair is maximal on both sides.
A maximal pair whose distance is short against what it shares is a run, start to end.
Its distance is the smallest period, because a shorter one would put another place between them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medtrail.session import python_workers_import

Run = tuple[int, int, int]  # start, length, period

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = [T.StructField("n_words", T.LongType()),
         T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
         T.StructField("collapsed", T.StringType())]


def _least_shared(min_length: int, min_repeats: int) -> int:
    """The fewest words that the two ends of a run can share."""
    return min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, min_length + 1))


def _may_repeat(words: np.ndarray, width: int) -> bool:
    """Whether any ``width`` words in a row may occur twice. A false alarm is possible, a miss is not."""
    if len(words) <= width:
        return False
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - width + 1 + k].astype(np.uint64)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """All places, ordered by the words that follow them, by prefix doubling."""
    n, span = len(words), 1
    rank = words.astype(np.int64) + 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:max(n - span, 0)] = rank[span:]
        key = rank * (n + 2) + ahead
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        rank[order] = np.cumsum(np.concatenate(([True], in_order[1:] != in_order[:-1])))
        if rank[order[-1]] == n:
            return order
        span *= 2


def _shared_words(words: list[int], order: list[int]) -> list[int]:
    """How many words each place of ``order`` shares with the one before it."""
    n = len(words)
    before = [-1] * n
    for previous, place in zip(order, order[1:]):
        before[place] = previous
    shared, length = [0] * n, 0
    for place in range(n):
        other = before[place]
        if other < 0:
            length = 0
            continue
        end = n - max(place, other)
        while length < end and words[place + length] == words[other + length]:
            length += 1
        shared[place] = length
        length = max(length - 1, 0)
    return [shared[place] for place in order]


def runs_of(words: list[int], min_length: int = 6, min_repeats: int = 4) -> list[Run]:
    """All runs of at least ``min_length`` words and ``min_repeats`` (2 or more) periods, by start and period.

    ``words`` are numbers from 0 that are equal where the words are.
    """
    numbers = np.array(words, np.int64)
    least = _least_shared(min_length, min_repeats)
    if not _may_repeat(numbers, least):
        return []
    order = _suffix_order(numbers).tolist()
    shared = _shared_words(words, order)
    left = [-1, *words[:-1]]
    found: list[Run] = []

    def meet(first: list[int], second: list[int], depth: int) -> list[int]:
        """The places of two children in one list. New neighbours are tested on the way."""
        large, small = (first, second) if len(first) >= len(second) else (second, first)
        for place in small:
            insort(large, place)
        new = set(small)
        for place in small:
            at = bisect_left(large, place)
            for other in (large[at - 1] if at else None, large[at + 1] if at + 1 < len(large) else None):
                if other is None or other in new or left[place] == left[other]:
                    continue
                period = abs(place - other)
                if depth >= (min_repeats - 1) * period and depth + period >= min_length:
                    found.append((min(place, other), depth + period, period))
        return large

    intervals: list[tuple[int, list[int]]] = []  # shared words and places of the open intervals
    places = [order[0]]
    for place, depth in zip([*order[1:], -1], [*shared[1:], 0]):
        while intervals and intervals[-1][0] > depth:
            deeper, earlier = intervals.pop()
            places = meet(earlier, places, deeper)
        if depth >= least:
            if intervals and intervals[-1][0] == depth:
                places = meet(intervals.pop()[1], places, depth)
            intervals.append((depth, places))
        places = [place]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _outside(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [word for word, depth in zip(words, np.cumsum(change).tolist()) if not depth]


def _scan(min_length: int, min_repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()  # bytes part at the six ASCII white-space characters
                numbers: dict[bytes, int] = {}
                found = runs_of([numbers.setdefault(w, len(numbers)) for w in words], min_length, min_repeats)
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(_outside(words, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, RUNS),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=[batch.schema.names[0], "n_words", "runs", "collapsed"])
    return run


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """The runs of every text, and the text with each run reduced to its first period.

    Returns ``id_col``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words from 0,
    ordered by start and period) and ``collapsed`` (the kept words, parted by one space), one row per
    row of ``docs``. Words are parted by ASCII white space and compared exactly. A null or
    empty text has no words, no runs and an empty ``collapsed``. Repeated rows and null ids stay as they
    are, and other columns are not read. Texts are handled one at a time, so there is no
    shuffle, and memory follows the longest text.
    """
    python_workers_import(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(_scan(min_length, min_repeats), T.StructType([rows.schema[0], *FOUND]))
