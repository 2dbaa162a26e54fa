"""Repeated strings against a dictionary of all byte windows."""

from __future__ import annotations

import random

import numpy as np
from corpus import SCHEMA, odd_documents
from pyspark.sql import functions as F

from statpanel.llm.common import NULL_ID, with_edits
from statpanel.llm.substring_dedup import (kept_bytes, prefix_classes, remove_repeated_substrings,
                                           repeated_substrings)


def expected(texts, width):
    """texts: {doc_key: bytes}; the bytes that stay."""
    seen, out = set(), {}
    for key in sorted(texts):
        body, gone = texts[key], set()
        for i in range(len(body) - width + 1):
            w = body[i:i + width]
            if w in seen:
                gone.update(range(i, i + width))
            seen.add(w)
        out[key] = bytes(b for i, b in enumerate(body) if i not in gone)
    return out


def test_substrings_against_all_windows(spark):
    docs = odd_documents(spark, words=150, n=40)
    texts = {NULL_ID if r.doc_id is None else r.doc_id: (r.text or "").encode() for r in docs.collect()}
    for width in (100, 33):
        rows = with_edits(docs, repeated_substrings(docs, width)).select("doc_id", "text", "_edit_spans").collect()
        got = {NULL_ID if r.doc_id is None else r.doc_id: kept_bytes((r.text or "").encode(), r._edit_spans, width)[1]
               for r in rows}
        assert got == expected(texts, width)
    clean = remove_repeated_substrings(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()


def test_backward_extension_groups_equal_prefixes():
    rng = random.Random(2)
    for _ in range(60):
        parts = ["".join(rng.choice("ab" if rng.random() < .5 else "abcd") for _ in range(rng.randint(1, 40)))
                 for _ in range(rng.randint(1, 8))]
        parts += parts[:2]
        text = "\0".join(parts) + "\0"
        depth = rng.randint(1, 12)
        found = prefix_classes(np.array([ord(c) if c != "\0" else 0 for c in text], np.int16), depth)
        strings = {i: text[i:i + depth] for i in range(len(text)) if len(text[i:i + depth]) == depth
                   and "\0" not in text[i:i + depth]}
        assert len({(strings[i], found[i]) for i in strings}) == len(set(strings.values())) == \
            len({found[i] for i in strings})


def test_a_text_that_repeats_itself(spark):
    docs = spark.createDataFrame([(1, "ab" * 500), (2, "xyz" * 70)], "doc_id long, text string")
    rows = remove_repeated_substrings(docs).orderBy("doc_id").select(F.length("text")).collect()
    assert [r[0] for r in rows] == [2, 3]


def test_repeated_rows_keep_their_text(spark):
    text, other = "".join(map(str, range(100))), "".join(map(str, range(900, 1000)))
    rows = [(1, text), (1, text), (None, other), (None, other), (2, text + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([text, text, other, other, "end"])
    for parts in (1, 5):
        assert sorted(r.text for r in remove_repeated_substrings(docs.repartition(parts)).collect()) == want


def test_no_documents(spark):
    assert remove_repeated_substrings(spark.createDataFrame([], SCHEMA)).count() == 0
