"""Licence phrases against a plain search for word sequences, and altered notices."""

from __future__ import annotations

import re

from medtrail.llm.license_scan import PHRASES, license_spans, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    starts, labels = [], set()
    for phrase, label in PHRASES:
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        starts += at
        labels |= {label} if at else set()
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))


def test_matches_a_plain_search(spark):
    texts = [None, "", "  \n", "two words", "Under the MIT License", "x under the mit-license; UNDER THE MIT LICENSE.",
             "Apache License, Version 2.0 and apache license version 3", "cc by nc cc by nc cc by nc", "CC BY-NC 4.0",
             "under the é mit license", "cc by nK", "éunder the mit license", "İ cc by nc", "word " * 30000 + "cc by nc"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_altered_notice_is_one_place_with_partial_coverage(spark):
    notice = ("Filler first. Permission is hereby granted, free of charge, to absolutely any person "
              "obtaining a copy of this software")
    docs = spark.createDataFrame([(1, notice), (1, notice), (2, "permission is hereby refused")], "doc_id long, text string")
    spans = license_spans(docs).collect()
    assert [(r.doc_id, r.label, r.first_word, r.end_word) for r in spans] == [(1, "mit", 2, 19)]
    assert 0.6 <= spans[0].coverage < 1
    assert sorted((r.doc_id, r.labels) for r in scan_licenses(docs).collect()) == [(1, "mit"), (1, "mit"), (2, "")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(docs).count() == 0
