"""Line removal against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random

from medtrail.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, first int"


def alike(a, b, min_words=8):
    if a == b:
        return True
    a, b = a.split(" "), b.split(" ")
    if min(len(a), len(b)) < min_words or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len, reverse=True)
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(rows):
    seen, out = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text.split("\n") if text is not None else []):
            if line.strip() and any(alike(line, s) for s in seen):
                continue
            kept.append(line)
        # A removed line still counts as an earlier one.
        seen += [x for x in (text or "").split("\n") if x.strip()]
        out[i] = None if text is None else kept
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    rows = []
    bases = [[rng.choice(words) for _ in range(n)] for n in (1, 3, 7, 8, 9, 9, 12, 30)]
    for i in range(60):
        lines = []
        for _ in range(3):
            line = list(rng.choice(bases))
            for _ in range(rng.choice((0, 1, 1, 2))):
                at = rng.randrange(len(line) + 1)
                line[at:at + rng.choice((0, 1))] = rng.choice(([], ["new"], [rng.choice(words)]))
                line = line or ["x"]
            lines.append(" ".join(line))
        rows.append((i, "\n".join([*dict.fromkeys(lines), ""])))
    rows += [(100, None), (101, ""), (102, " \n "), (103, "long " * 9000 + "\n" + "\n".join(map(str, range(3000))))]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame([(i, t, 1) for i, t in rows], SCHEMA)).collect()}
    want = {i: None if lines is None else "\n".join(lines) for i, lines in brute_force(rows).items()}
    assert {i: t for i, t in got.items() if t != want[i]} == {}


def test_repeated_rows_and_empty_table(spark):
    rows = [(5, "same line\nmine", 1), (5, "same line\nmine", 1), (6, "same line", 1), (None, None, None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in got if r.doc_id) == [
        (5, "same line\nmine", 0), (5, "same line\nmine", 0), (6, "", 1)]
    assert len(got) == 4 and drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_lines(spark):
    words = [f"w{i * i % 9973}" for i in range(40_000)]
    changed, shorter = [*words[:30_000], "other", *words[30_001:]], words[:300] + words[301:]
    rows = [(i, " ".join(line), 1) for i, line in enumerate((words, changed, shorter, words[::-1]))]
    got = {r.doc_id: r.n_removed for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 0}
