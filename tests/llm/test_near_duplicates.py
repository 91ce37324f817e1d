"""Near-duplicate groups against exact set comparison on invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from medtrail.llm.near_duplicates import estimated_similarity, hyper_registers, near_duplicate_groups
from medtrail.llm.shingles import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        return i if group[i] == i else top(group[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def test_matches_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one TWO"), (5, "one two"), (6, "long " * 40000)]
    for size in (6, 11, 12, 30, 90, 400):
        for _ in range(3):
            base = [rng.choice(words) for _ in range(size)]
            rows.append((len(rows), " ".join(base)))
            for _ in range(8):  # copies with one to three changed words
                copy = list(base)
                for _ in range(rng.randint(1, 3)):
                    copy[rng.randrange(size)] = "x" if rng.random() < 0.5 else rng.choice(words)
                rows.append((len(rows), " ".join(copy).upper()))
            rows.append((len(rows), " ".join(base[:-1])))
    docs = spark.createDataFrame([(i, t, -i) for i, t in rows], "doc_id long, text string, component long")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (3, "a b c d e f"), (None, "z")], schema)
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, None, True), (3, 3, True), (7, 3, False), (7, 3, False)]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_register_estimate_is_close():
    words = [f"w{i}" for i in range(4000)]
    texts = pa.array([" ".join(words[:3000]), " ".join(words[500:3500])])
    (values, offsets), = shingle_sets(texts, 5)
    slots, codes = hyper_registers(values, offsets)
    table = np.zeros(2 * 256, np.uint16)
    table[slots] = codes
    n = np.diff(offsets)
    similar, _ = estimated_similarity(table[None, :256], table[None, 256:], n[:1], n[1:])
    assert abs(similar[0] - 2496 / 3496) < 0.12
