"""SentencePiece encoding with several distinct sampled segmentations per text, and decoding.

Pieces never reach across the start of a word, so the lattice of a text is a chain of word
lattices. Forward sums over a word's lattice give the exact chance of each last piece, and
walking back from the end draws a segmentation.

Distinct segmentations come from a best-first search with Gumbel noise (top-k without
replacement). The first draw takes the largest perturbed score of all. What remains splits
into sets, one for each word: equal to the draw before that word, different at it and free
after it. The mass of a set gives the distribution of its best perturbed score, so the
set with the best score holds the next segmentation. The best score left over at the end is
the threshold from which each sample's chance of inclusion follows.

All random numbers are hashes of the row key, so a row gets the same samples anywhere.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtrail.llm.shingles import _BYTE_CODES, _POWERS, mix, text_slices
from medtrail.session import python_workers_import

SPACE = 0x20
# A single byte is far less likely than any piece that covers it.
BYTE_PENALTY = 12.0
SAMPLES = "key long, rank int, pieces array<int>, log_prob double, log_inclusion double"


class Pieces:
    """The vocabulary of a model file as a byte trie with a log-probability for each piece.

    The model ranks its pieces by merge order and has no probabilities, so they follow
    Zipf's law over that rank, sharpened or flattened by ``alpha``.
    """

    def __init__(self, model: bytes, alpha: float):
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.log_prob = -alpha * np.log(np.arange(n) + 10.0)
        self.byte_piece = np.zeros(256, np.int64)
        prefixes, ends = {b"": 0}, {}
        for i in range(n):
            if sp.is_byte(i):
                self.byte_piece[int(sp.id_to_piece(i)[1:-1], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i)):
                raw = sp.id_to_piece(i).replace("▁", " ").encode()
                for j in range(1, len(raw) + 1):
                    prefixes.setdefault(raw[:j], len(prefixes))
                ends[raw] = i
        self.log_prob[self.byte_piece] -= BYTE_PENALTY
        parents = {p[:-1] for p in prefixes if p}
        rows = {p: r for r, p in enumerate(sorted(parents))}
        self.next = np.zeros((len(rows), 256), np.int32)  # 0: no such piece
        self.row = np.full(len(prefixes), -1, np.int32)
        self.piece = np.full(len(prefixes), -1, np.int32)
        for p, state in prefixes.items():
            if p:
                self.next[rows[p[:-1]], p[-1]] = state
            if p in rows:
                self.row[state] = rows[p]
            self.piece[state] = ends.get(p, -1)


class Lattices:
    """The lattices of many words side by side, ready to be sampled from their ends."""

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray):
        """``data`` holds the words one after another; ``starts`` has their limits."""
        n = len(data)
        word = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        at, stop = np.arange(n), starts[word + 1]
        single = np.flatnonzero(data != SPACE)  # a space always has a piece of its own
        begins, ends, ids = [single], [single + 1], [pieces.byte_piece[data[single]]]
        state, depth = np.zeros(n, np.int64), 0
        while len(at):
            state = pieces.next[pieces.row[state], data[at + depth]]
            depth += 1
            found = pieces.piece[state] >= 0
            begins.append(at[found])
            ends.append(at[found] + depth)
            ids.append(pieces.piece[state[found]].astype(np.int64))
            on = (state > 0) & (pieces.row[state] >= 0) & (at + depth < stop[at])
            at, state = at[on], state[on]
        begins, ends, ids = map(np.concatenate, (begins, ends, ids))
        # Node 'start + word + i' lies after i bytes of a word.
        owner = word[begins]
        begins, ends = begins + owner, ends + owner
        order = np.argsort(ends, kind="stable")
        self.begins, ends, self.ids = begins[order], ends[order], ids[order]
        nodes = n + len(starts) - 1
        self.first = np.searchsorted(ends, np.arange(nodes + 1))
        self.open = starts[:-1] + np.arange(len(starts) - 1)
        self.close = starts[1:] + np.arange(len(starts) - 1)
        total = np.zeros(nodes)
        score = pieces.log_prob[self.ids]
        depth = ends - np.repeat(self.open, self.first[self.close + 1] - self.first[self.open])
        by_depth = np.argsort(depth, kind="stable")
        limits = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2)) if n else [0]
        for low, high in zip(limits[:-1], limits[1:]):
            edges = by_depth[low:high]
            end = ends[edges]
            group = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
            value = total[self.begins[edges]] + score[edges]
            top = np.maximum.reduceat(value, group)
            size = np.diff(np.append(group, len(edges)))
            total[end[group]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, size)), group))
        self.log_share = total[self.begins] + score - total[ends]
        running = np.cumsum(np.exp(self.log_share))
        base = np.concatenate(([0.0], running))[self.first[ends]]
        self.up_to = running - base  # rises to 1 over the edges into a node
        last = self.first[1:][np.diff(self.first) > 0] - 1
        self.up_to[last] = 2.0

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation of each word: (pieces, limits, log-probabilities)."""
        node, origin = self.close[words], self.open[words]
        active, steps = np.arange(len(words)), []
        log_prob = np.zeros(len(words))
        sizes, step = np.zeros(len(words), np.int64), 0
        while len(active):
            chance = (mix(keys[active] + np.uint64(step + 1)) >> np.uint64(11)) * 2.0 ** -53
            edge = self.first[node]
            seek = np.flatnonzero(chance >= self.up_to[edge])
            while len(seek):
                edge[seek] += 1
                seek = seek[chance[seek] >= self.up_to[edge[seek]]]
            steps.append((active, self.ids[edge]))
            log_prob[active] += self.log_share[edge]
            sizes[active] += 1
            node = self.begins[edge]
            on = node > origin[active]
            active, node, step = active[on], node[on], step + 1
        limits = np.concatenate(([0], np.cumsum(sizes)))
        out = np.zeros(limits[-1], np.int32)
        for back, (who, ids) in enumerate(steps):
            out[limits[who + 1] - 1 - back] = ids
        return out, limits, log_prob

    def draw_other(self, word: int, banned: dict[tuple, float], chances: Iterator[float]) -> tuple[tuple, float]:
        """A segmentation of one word that is none of ``banned`` (pieces to probability)."""
        while True:
            node, so_far, tail = int(self.close[word]), 0.0, ()
            while node != self.open[word]:
                edges = range(self.first[node], self.first[node + 1])
                left = [math.exp(so_far + self.log_share[e]) for e in edges]
                for pieces, p in banned.items():
                    if len(pieces) > len(tail) and pieces[len(pieces) - len(tail):] == tail:
                        left[next(i for i, e in enumerate(edges) if self.ids[e] == pieces[-1 - len(tail)])] -= p
                left = np.maximum(left, 0.0)
                at = min(int(np.searchsorted(np.cumsum(left), next(chances) * left.sum(), "right")), len(left) - 1)
                edge = edges[at]
                so_far += float(self.log_share[edge])
                tail, node = (int(self.ids[edge]), *tail), int(self.begins[edge])
            if tail not in banned:  # else rounding led astray
                return tail, so_far


def _gumbel(mass: np.ndarray, bound: float, chance: np.ndarray) -> np.ndarray:
    """Largest perturbed scores of sets with these log-masses, given that none exceeds ``bound``."""
    return mass - np.logaddexp(mass - bound, np.log(-np.log(chance)))


def _uniform(key: int, salt: int, n: int) -> np.ndarray:
    start = np.uint64((key + salt * 0x632BE59BD9B4E019) & (1 << 64) - 1)
    return ((mix(start + np.arange(1, n + 1, dtype=np.uint64)) >> np.uint64(12)) + 0.5) * 2.0 ** -52


def _distinct_samples(lattices: Lattices, words: np.ndarray, draws: list, low: int, high: int, key: int, k: int):
    """Up to ``k`` different segmentations of words ``low`` to ``high``: (pieces, log-prob, perturbed threshold)."""
    n = high - low
    if n == 0:
        return [(np.zeros(0, np.int32), 0.0)], -math.inf
    paths, branches = [], []
    bound = float(-np.log(-np.log(_uniform(key, 1, 1)))[0])
    parent, at, banned = None, 0, {}
    for t in range(k):
        pieces, limits, log_prob = draws[t]
        own, ids = log_prob[low:high].copy(), pieces[limits[low + at]:limits[high]]
        cuts = limits[low:high + 1] - limits[low]
        if parent is not None:
            before, own_before, cuts_before = paths[parent]
            middle = tuple(pieces[limits[low + at]:limits[low + at + 1]].tolist())
            if middle in banned:
                chances = (float(c) for i in count(1) for c in _uniform(key, t * 1000 + i, 64))
                middle, own[at] = lattices.draw_other(words[low + at], banned, chances)
            ids = np.concatenate((before[:cuts_before[at]], np.array(middle, np.int32), pieces[limits[low + at + 1]:limits[high]]))
            own[:at] = own_before[:at]
            behind = limits[low + at + 1:high + 1] - limits[low + at + 1] + cuts_before[at] + len(middle)
            cuts = np.concatenate((cuts_before[:at + 1], behind))
        paths.append((ids, own, cuts))
        # What is left below this path: different at word i >= at, equal before it.
        barred = banned | {tuple(ids[cuts[at]:cuts[at + 1]].tolist()): float(np.exp(own[at]))}
        gone = np.exp(own[at:])
        gone[0] = sum(barred.values())
        mass = np.cumsum(own)[at:] - own[at:] + np.log(np.maximum(1 - gone, 1e-300))
        best = np.where(gone < 1 - 1e-12, _gumbel(mass, bound, _uniform(key, t + 2, len(mass))), -math.inf)
        branches.append((best, at, barred))
        parent = max(range(len(branches)), key=lambda b: branches[b][0].max())
        scores, first, barred = branches[parent]
        i = int(scores.argmax())
        bound, at = float(scores[i]), first + i
        if math.isinf(bound):
            break
        ids, own, cuts = paths[parent]
        banned = barred if i == 0 else {tuple(ids[cuts[at]:cuts[at + 1]].tolist()): float(np.exp(own[at]))}
        scores[i] = -math.inf
    return [(ids, float(own.sum())) for ids, own, _ in paths], bound


def _sampler(model: bytes, k: int, alpha: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model, alpha)
        for batch in batches:
            row_keys = batch.column("key").to_numpy()
            for first, end, data, offsets in text_slices(batch.column("text"), 1 << 20):
                n = end - first
                # A space opens every text, as the model expects.
                data = np.insert(data, offsets[:-1], SPACE)
                offsets = offsets + np.arange(n + 1)
                empty = np.diff(offsets) == 1
                data, offsets = np.delete(data, offsets[:-1][empty]), offsets - np.concatenate(([0], np.cumsum(empty)))
                space = data == SPACE
                opens = space.copy()
                opens[1:] &= ~space[:-1]
                opens[offsets[:-1][~empty]] = True
                starts = np.append(np.flatnonzero(opens), len(data))
                up, down = _POWERS.upto(len(data) + 1)
                sums = np.concatenate(([np.uint64(0)], np.cumsum(_EXACT_BYTES[data] * up[:len(data)], dtype=np.uint64)))
                hashes = mix((sums[starts[1:]] - sums[starts[:-1]]) * down[starts[:-1]])
                _, sample, words = np.unique(hashes, return_index=True, return_inverse=True)
                lengths = np.diff(starts)[sample]
                limits = np.concatenate(([0], np.cumsum(lengths)))
                take = np.arange(limits[-1]) + np.repeat(starts[:-1][sample] - limits[:-1], lengths)
                lattices = Lattices(pieces, data[take], limits)
                doc_words = np.searchsorted(starts[:-1], offsets)
                keys = mix(row_keys[first:end].astype(np.uint64) ^ np.uint64(seed))
                place = np.arange(len(words)) - np.repeat(doc_words[:-1], np.diff(doc_words))
                word_keys = mix(np.repeat(keys, np.diff(doc_words)) + place.astype(np.uint64))
                draws = [lattices.draw(words, mix(word_keys + np.uint64(t << 40))) for t in range(k)]
                out = []
                for i in range(n):
                    samples, threshold = _distinct_samples(lattices, words, draws, doc_words[i], doc_words[i + 1], int(keys[i]), k)
                    for rank, (ids, log_prob) in enumerate(samples, 1):
                        gap = log_prob - threshold
                        included = 0.0 if gap > 30 else gap if gap < -30 else math.log(-math.expm1(-math.exp(gap)))
                        out.append((row_keys[first + i], rank, ids, log_prob, included))
                key, rank, ids, log_prob, included = zip(*out)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32)), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(rank, pa.int32()), lists, pa.array(log_prob, pa.float64()),
                                                  pa.array(included, pa.float64())],
                                                 names=["key", "rank", "pieces", "log_prob", "log_inclusion"])
    return run


# Every byte has its own code here, capitals too.
_EXACT_BYTES = mix(_BYTE_CODES + np.arange(256, dtype=np.uint64))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sample_segmentations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None,
                         k: int = 2, alpha: float = 0.5, seed: int = 17) -> DataFrame:
    """Up to ``k`` distinct segmentations of each text, one row each.

    Returns ``id_col``, ``rank`` (from 1, by perturbed score), ``pieces`` (ids of the
    model), ``log_prob`` of the segmentation and ``log_inclusion``, the log of the chance
    that it is among the samples, given the threshold. Decoding any row gives the text
    back. A text with fewer segmentations has fewer rows; a null or empty one has a single
    row without pieces. Equal rows get equal samples. A null id counts as its own key.
    """
    python_workers_import(docs.sparkSession)
    with open(model_file or default_model(), "rb") as f:
        model = f.read()
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return (rows.withColumn("key", F.coalesce("key", F.lit(_NULL_KEY))).mapInArrow(_sampler(model, k, alpha, seed), SAMPLES)
            .withColumn("key", F.nullif("key", F.lit(_NULL_KEY))).withColumnRenamed("key", id_col))


_NULL_KEY = -(1 << 63)


def decode_pieces(pieces: Column, model_file: str | None = None) -> Column:
    """The text of an array of piece ids; null stays null."""
    with open(model_file or default_model(), "rb") as f:
        model = f.read()

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in ids:
            yield batch.map(lambda x: None if x is None else sp.decode([int(i) for i in x]))

    return decode(pieces)
