"""Sampled segmentations: exact round trips, distinct samples and right frequencies."""

from __future__ import annotations

from collections import Counter

import numpy as np
import sentencepiece

from medtrail.llm.segment_sampling import Lattices, Pieces, decode_pieces, default_model, sample_segmentations

SCHEMA = "doc_id long, text string, rank string"


def test_round_trip_and_distinct(spark):
    texts = ["Hello world, hello again.", " two  spaces ", "line\nbreak\ttab", "naïve 東京 \U0001F600", "a", None, "",
             "unbroken" * 3000, "many words " * 20000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "no id", "x")]
    out = sample_segmentations(spark.createDataFrame(rows, SCHEMA), k=4).withColumn("back", decode_pieces("pieces")).collect()
    assert all(r.back == ("no id" if r.doc_id is None else texts[r.doc_id] or "") for r in out)
    groups = {i: [tuple(r.pieces) for r in out if r.doc_id == i] for i in range(len(texts))}
    assert len(groups[0]) == 8 and len(set(groups[0])) == 4  # repeated rows repeat their samples
    assert all(len(set(g)) == 4 for i, g in groups.items() if i in (1, 2, 3, 7, 8))
    assert groups[5] == groups[6] == [()]
    assert all(r.log_prob <= 0 and r.log_inclusion <= 0 for r in out)
    assert sample_segmentations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_frequencies_match_probabilities(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "'the cat' AS text", "'' AS rank")
    out = sample_segmentations(rows, k=2).collect()
    first = Counter(tuple(r.pieces) for r in out if r.rank == 1)
    chance = {tuple(r.pieces): np.exp(r.log_prob) for r in out}
    for pieces, p in chance.items():
        assert abs(first[pieces] / 6000 - p) < 5 * np.sqrt(p * (1 - p) / 6000) + 1e-3
    # The second sample follows the same chances among what the first left over.
    second = Counter(tuple(r.pieces) for r in out if r.rank == 2)
    for pieces, p in chance.items():
        want = sum(q * p / (1 - q) for other, q in chance.items() if other != pieces and q < 1)
        assert abs(second[pieces] / 6000 - want) < 5 * np.sqrt(want * (1 - want) / 6000 + 1e-9) + 5e-3


def test_word_probabilities_match_enumeration():
    with open(default_model(), "rb") as f:
        model = f.read()
    pieces, word = Pieces(model, 1.0), b" there"
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = {sp.id_to_piece(i).replace("▁", " ").encode(): i for i in range(sp.get_piece_size()) if not sp.is_byte(i)}

    def total(at):
        if at == len(word):
            return 1.0
        out = np.exp(pieces.log_prob[pieces.byte_piece[word[at]]]) * total(at + 1) if word[at] != 32 else 0.0
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in ids:
                out += np.exp(pieces.log_prob[ids[word[at:end]]]) * total(end)
        return out

    lattice = Lattices(pieces, np.frombuffer(word, np.uint8), np.array([0, len(word)]))
    drawn, _, log_prob = lattice.draw(np.zeros(1, int), np.array([5], np.uint64))
    assert np.isclose(log_prob[0], pieces.log_prob[drawn].sum() - np.log(total(0)))
