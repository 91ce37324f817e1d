"""Token links and their counts against a plain loop over all pairs of tokens."""

from __future__ import annotations

import os
from collections import Counter

from medtrail.llm import token_alignment as A

TEXTS = ["The cat sat on the mat.", "the cat  sat\non the mat", "Über naïve façade — 你好, 世界!", "a", " ", "x" * 300, "", None,
         "1234567 <|endoftext|> <s> don't", "▁odd▁", "ﬁne ½ ①", "The cat sat on the mat."] + [f"w{i} the cat {i * 7919}" for i in range(80)]


def spans(ids, tokens):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return out


def plain_alignment(texts):
    from tokenizers import Tokenizer
    vocabulary, model = A.default_files()
    first, second = A.ByteTokenizer(open(vocabulary, encoding="utf-8").read()), A.PieceTokenizer(open(model, "rb").read())
    reference = Tokenizer.from_file(vocabulary)
    reference.encode_special_tokens = True
    rows, links = [], []
    for text in texts:
        a = spans(reference.encode(" " + text, add_special_tokens=False).ids, first.tokens) if text else []
        b = spans(second.model.encode(text), second.tokens) if text else []
        whole = (" " + (text or "")).encode()
        if any(b"".join(side.tokens[i] for *_, i in x) != whole for side, x in ((first, a), (second, b))):
            a = b = []
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in x if start <= s and e <= cut) for x in (a, b)))
            start = cut
        links.append([(i, j) for s, e, i in a for t, f, j in b if max(s, t) < min(e, f)])
        rows.append((len(a), len(b), len(cuts), len(links[-1]), ";".join(groups)))
    counts = Counter(pair for x in links for pair in x)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    sums = [(sum(counts[p] == highest[p[1]] for p in x), sum(counts[p] for p in x)) for x in links]
    documents = Counter(pair for x in links for pair in set(x))
    return [(*r[:4], *s, r[4]) for r, s in zip(rows, sums)], {p: (documents[p], n, n == highest[p[1]]) for p, n in counts.items()}


def test_matches_plain_loop(spark, monkeypatch):
    want, pairs = plain_alignment(TEXTS)
    assert any(r[0] == 0 and t for r, t in zip(want, TEXTS)), "one text must not come back byte for byte"
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string")
    texts, counted = A.align_tokenizers(docs.repartition(3))
    got = {r.doc_id: tuple(r)[1:] for r in texts.collect()}
    assert len(got) == len(TEXTS)
    for i, row in enumerate(want):
        assert got[None if i == 3 else i] == row, TEXTS[i]
    assert {(r.a, r.b): (r.documents, r.links, r.best) for r in counted.collect()} == pairs


def test_many_blocks_and_dense_bitmaps():
    """Bitmaps of either form give back their documents."""
    import numpy as np
    for places in ([], [0], [4095], list(range(0, 4096, 3)), list(range(300)), list(range(4096))):
        assert A._unpack(A._pack(np.array(places, np.int64))).tolist() == places
    assert os.path.exists(A.default_files()[0])


def test_empty_table(spark):
    texts, pairs = A.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"))
    assert texts.count() == 0 and pairs.count() == 0
