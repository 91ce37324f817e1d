"""Which tokens of two tokenizers belong together, by how often they share bytes in a corpus.

Each text is encoded by both tokenizers. Tokens whose bytes overlap are linked, and places
where tokens of both end cut the text into groups. How often two ids are linked is counted
with an inverted index: for every block of documents and every pair of ids there are
bitmaps of the documents that hold the pair. Bit ``j`` of a document's number of links
stands in plane ``j``. The planes joined by OR and popcounted give the pair's documents, and the
planes' own popcounts, each times its power of two, give its links. These are summed over all blocks. The
counts then travel back to the blocks, where the bitmaps tell which documents they go to.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from medtrail.llm.storage import stored
from medtrail.session import python_workers_import

BLOCK_DOCS = 4096
SLICE_BYTES = 1 << 20
# How byte-level vocabularies cut a text into pieces before merging bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEPARATORS = (",", "|", ";", "\n")


def default_files() -> tuple[str, str]:
    """The byte-level vocabulary and the piece model in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, back to the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary file; special tokens are plain text."""

    def __init__(self, vocabulary: str):
        import tiktoken
        spec, letters = json.loads(vocabulary), _byte_letters()
        special = {token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before the text itself."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = enumerate(self.model.id_to_piece(list(range(self.model.get_piece_size()))))
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """(first, end) of runs of texts of about ``SLICE_BYTES`` characters and at most ``BLOCK_DOCS`` texts."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES or i + 1 - first == BLOCK_DOCS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _pack(places: np.ndarray) -> bytes:
    """A set of documents of a block: as two bytes each, or as a bitmap where that is shorter."""
    if 2 * len(places) <= BLOCK_DOCS // 8:
        return b"\0" + places.astype(np.uint16).tobytes()
    bits = np.zeros(BLOCK_DOCS, bool)
    bits[places] = True
    return b"\1" + np.packbits(bits).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    body = np.frombuffer(packed, np.uint8, offset=1)
    return body.view(np.uint16) if packed[0] == 0 else np.flatnonzero(np.unpackbits(body))


class _Aligner:
    """Alignments of texts with two tokenizers, many texts in one numpy pass."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer):
        self.sides = first, second
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]
        self.width = len(second.tokens)
        ids = [*range(len(first.tokens)), *range(self.width)]
        self.words = np.array([f"{i}{mark}" for mark in SEPARATORS for i in ids], object)

    def _encoded(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides. A text that either does not reproduce byte for byte has none."""
        full = [i for i, text in enumerate(texts) if text]
        out = tuple([[] for _ in texts] for _ in self.sides)
        some = [texts[i] for i in full]
        for i, text, *ids in zip(full, some, *(side.encode(some) for side in self.sides)):
            whole = b" " + text.encode()
            if all(b"".join(map(side.tokens.__getitem__, x)) == whole for side, x in zip(self.sides, ids)):
                out[0][i], out[1][i] = ids
        return out

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
        """Columns for each text; then the pair of ids and the text of every link."""
        encoded = self._encoded(texts)
        counts = [np.array([len(x) for x in side], np.int64) for side in encoded]
        a, b = (np.fromiter((i for x in side for i in x), np.int64, n.sum()) for side, n in zip(encoded, counts))
        ends_a, ends_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        # Both sides cover the same bytes. Between two neighbouring ends lies one overlap of two tokens.
        ends = np.union1d(ends_a, ends_b)
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        text_of_a, text_of_b = (np.repeat(np.arange(len(texts)), n) for n in counts)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        link_text = text_of_a[at_a]
        group_text = text_of_a[np.searchsorted(ends_a, both)]
        columns = {"n_a": counts[0], "n_b": counts[1], "n_groups": np.bincount(group_text, minlength=len(texts)),
                   "n_links": np.bincount(link_text, minlength=len(texts)),
                   "groups": self._written(a, b, np.searchsorted(both, ends_a), np.searchsorted(both, ends_b),
                                           text_of_a, text_of_b, counts[0])}
        return columns, a[at_a] * self.width + b[at_b], link_text

    def _written(self, a, b, group_a, group_b, text_a, text_b, counts) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` of every text: ids of a group, first side and second side."""
        side = np.concatenate((group_a * 2, group_b * 2 + 1))
        order = np.argsort(side, kind="stable")
        side, text = side[order], np.concatenate((text_a, text_b))[order]
        mark = np.full(len(order), 3)
        mark[:-1] = np.where(side[1:] == side[:-1], 0, np.where(side[1:] // 2 == side[:-1] // 2, 1,
                                                                np.where(text[1:] == text[:-1], 2, 3)))
        ids = np.concatenate((a, b + len(self.sides[0].tokens)))[order]
        lines = iter("".join(self.words[ids + mark * (len(self.words) // len(SEPARATORS))].tolist()).split("\n"))
        return [next(lines) if n else "" for n in counts.tolist()]


ALIGNED = T.StructType([T.StructField(name, kind) for name, kind in {
    "block": T.LongType(), "place": T.IntegerType(), "n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(),
    "n_links": T.LongType(), "groups": T.StringType(), "pair": T.LongType(), "documents": T.LongType(), "links": T.LongType(),
    "planes": T.ArrayType(T.BinaryType())}.items()])


def _postings(block: int, pairs: np.ndarray, places: np.ndarray) -> Iterator[dict]:
    """For every pair of a block, its documents and links and the planes they come from."""
    keys, times = np.unique(pairs * BLOCK_DOCS + places, return_counts=True)
    pairs, places = np.divmod(keys, BLOCK_DOCS)
    starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))) if len(pairs) else np.zeros(0, np.int64)
    for first, end in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)]):
        held, count = places[first:end], times[first:end]
        planes = [held[(count >> j) & 1 == 1] for j in range(int(count.max()).bit_length())]
        yield {"block": block, "pair": int(pairs[first]), "documents": len(held),
               "links": sum(len(plane) << j for j, plane in enumerate(planes)), "planes": [_pack(plane) for plane in planes]}


def _index(vocabulary: str, model: bytes):
    """Rows of two kinds: one for each document, then one for each pair of ids of its block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(ByteTokenizer(vocabulary), PieceTokenizer(model))
        block, used, held = TaskContext.get().partitionId() << 32, 0, []
        schema = None  # the type of the ids comes with the first batch

        def postings() -> Iterator[pa.RecordBatch]:
            rows = list(_postings(block, *map(np.concatenate, zip(*held)))) if held else []
            for first in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist(rows[first:first + 10_000], schema)

        for batch in batches:
            schema = schema or pa.schema([batch.schema.field(0), *to_arrow_schema(ALIGNED)])
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for first, end in _slices(texts):
                if used + end - first > BLOCK_DOCS:
                    yield from postings()
                    block, used, held = block + 1, 0, []
                columns, pairs, link_text = aligner.align(texts[first:end])
                held.append((pairs, link_text + used))
                n = end - first
                filled = {schema.names[0]: batch.column(0)[first:end], "block": np.full(n, block), "place": np.arange(used, used + n), **columns}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled[f.name], f.type) if f.name in filled else pa.nulls(n, f.type) for f in schema], schema=schema)
                used += n
        if schema:
            yield from postings()
    return run


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the pairs' counts for each document of a block. Rows come block by block."""
    names = ["block", "place", "n_best", "count_sum"]
    block, sums = None, np.zeros((2, BLOCK_DOCS), np.int64)

    def rows() -> pa.RecordBatch:
        places = np.flatnonzero(sums[1])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(places), block, np.int64)), pa.array(places, pa.int32()),
                                           pa.array(sums[0][places]), pa.array(sums[1][places])], names=names)

    for batch in batches:
        for at, planes, count, best in zip(*(batch.column(c).to_pylist() for c in ("block", "planes", "count", "best"))):
            if at != block:
                if block is not None:
                    yield rows()
                block, sums = at, np.zeros((2, BLOCK_DOCS), np.int64)
            for j, plane in enumerate(planes):
                places = _unpack(plane)
                sums[1][places] += count << j
                if best:
                    sums[0][places] += 1 << j
    if block is not None:
        yield rows()


def align_tokenizers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_file: str | None = None,
                     model_file: str | None = None, keep: Callable[[Column], Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """The alignment of every text, and the counts of all linked pairs of ids.

    The first table has one row per row of ``docs``: ``id_col``, the tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to the first-side id that is linked with their
    second-side id most often in the corpus, ties included), ``count_sum`` (the pairs' corpus-wide
    links, summed over the text's links) and ``groups`` (``a1,a2|b1;a3|b2,b3``). ``keep`` replaces the
    groups by an expression over them, such as a digest, before they are stored. The second table has
    ``a``, ``b``, ``documents``, ``links`` and ``best``.

    A text has no tokens, zeros and empty groups if it is null or empty, or if the tokens of a side do
    not give back its bytes after one space. Repeated rows count each time, null ids stay, and other
    columns are not read. Blocks hold at most ``BLOCK_DOCS`` texts, so a pair's bitmap stays small however
    common it is.
    """
    python_workers_import(docs.sparkSession)
    files = default_files()
    with open(vocabulary_file or files[0], encoding="utf-8") as f:
        vocabulary = f.read()
    with open(model_file or files[1], "rb") as f:
        model = f.read()
    width = len(PieceTokenizer(model).tokens)
    rows = docs.select(F.col(id_col).alias("_key"), F.col(text_col).cast("string").alias("_text"))
    index = rows.mapInArrow(_index(vocabulary, model), T.StructType([rows.schema[0], *ALIGNED]))
    if keep is not None:
        index = index.withColumn("groups", keep(F.col("groups")))
    index = stored(index, "alignments")
    aligned, postings = index.where("pair IS NULL"), index.where("pair IS NOT NULL")

    pairs = postings.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("count"))
    pairs = stored(pairs.withColumn("b", F.col("pair") % width), "pairs")
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = pairs.join(highest, "b").withColumn("best", F.col("count") == F.col("highest"))

    # The counts go back to the blocks, and by the bitmaps to their documents.
    counted = (postings.select("block", "pair", "planes").join(pairs.select("pair", "count", "best").hint("merge"), "pair")
               .select("block", "planes", "count", "best").repartition("block").sortWithinPartitions("block"))
    scores = counted.mapInArrow(_returned, "block long, place int, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    texts = aligned.join(scores.hint("merge"), ["block", "place"], "left").select(
        F.col("_key").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups")
    return texts, pairs.select((F.col("pair") / width).cast("int").alias("a"), F.col("b").cast("int").alias("b"),
                               "documents", F.col("count").alias("links"), "best")
