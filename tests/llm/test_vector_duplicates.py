"""Vector groups against all cosines."""

from __future__ import annotations

import math

import numpy as np

from medtrail.llm.vector_duplicates import hadamard, vector_groups

SCHEMA = "vec_id long, embedding array<float>, component long"


def brute_force(rows, bound=0.95):
    unit = {}
    for i, v, _ in rows:
        v = None if v is None or None in v else np.asarray(np.float32(v), np.float64)
        if v is not None and len(v) and np.isfinite(v).all() and v.any():
            unit[i] = v / np.linalg.norm(v)
    links = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= bound]
             if i in unit else [] for i, _, _ in rows}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def test_matches_all_cosines(spark):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(25):
        base = rng.normal(size=24)
        for size in (0, 0, 0.15, 0.15, 0.3):  # two equal, others near or further
            rows.append((len(rows) * 3, [float(x) for x in base + size * rng.normal(size=24)], 1))
    rows += [(1, None, 1), (2, [], 1), (4, [0.0] * 24, 1), (5, [math.nan] * 24, 1), (7, [None] * 24, 1),
             (8, rows[0][1][:20], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_pairs_are_found_among_many_unrelated_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12000, 16))
    pairs = base[:1500] + 0.15 * rng.normal(size=(1500, 16))
    x = np.float32(np.concatenate((base, pairs)))
    unit = np.float64(x) / np.linalg.norm(np.float64(x), axis=1)[:, None]
    links = np.concatenate([(unit[i:i + 500] @ unit.T >= 0.95).sum(1) - 1 for i in range(0, len(x), 500)])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    for room in (100, 2048, 20000):  # three corners a bucket, two, and one with buckets of several blocks
        got = {r.vec_id: r.n_links for r in vector_groups(vectors, room=room).collect()}
        assert [got[i] for i in range(len(x))] == links.tolist()


def test_empty_table_and_transform(spark):
    assert vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    x = np.random.default_rng(2).normal(size=(3, 16))
    assert np.allclose(hadamard(hadamard(x)), x)
