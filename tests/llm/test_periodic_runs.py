"""Runs against a plain search over all periods."""

from __future__ import annotations

import random

from medtrail.llm.periodic_runs import find_periodic_runs, runs_of


def plain_runs(words, min_length, min_repeats):
    n, out = len(words), []
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and len(run) >= max(min_length, min_repeats * period) and not smaller:
                out.append((start, len(run), period))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_words(rng):
    words = [rng.choice("ab cdef"[:rng.choice([1, 2, 5, 7])].split() or ["a"]) for _ in range(rng.randrange(60))]
    words = [rng.choice(w) for w in words]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randrange(3, 11)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_match_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words, ids = looping_words(rng), {}
        numbers = [ids.setdefault(w, len(ids)) for w in words]
        for limits in ((6, 4), (2, 2), (4, 3)):
            assert runs_of(numbers, *limits) == plain_runs(words, *limits)


def test_long_loops_are_one_run():
    assert runs_of([0] * 100_000) == [(0, 100_000, 1)]
    assert runs_of([i % 9_000 for i in range(100_000)]) == [(0, 100_000, 9_000)]


def test_texts(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(looping_words(rng)), "x") for i in range(200)]
    rows += [(3, rows[3][1], "y"), (None, "a " * 9, "x"), (900, None, None), (901, "", "x"), (902, " \n", "x"),
             (903, "é é " * 7 + "É", "x")]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "n_words", "runs", "collapsed"]
    want = []
    for key, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, 6, 4)
        want.append((key, len(words), runs, collapsed(words, runs)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
