"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import re

from corpus import SCHEMA, odd_documents

from statpanel.llm.passage_dedup import remove_repeated_passages


def expected(rows, width):
    order = lambda r: float("-inf") if r.doc_id is None else r.doc_id
    words = {id(r): re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in rows}
    windows = lambda r: [tuple(words[id(r)][i:i + width]) for i in range(len(words[id(r)]) - width + 1)]
    first = {}
    for r in sorted(rows, key=order):
        for w in windows(r):
            first.setdefault(w, order(r))
    out = []
    for r in rows:
        gone = {j for i, w in enumerate(windows(r)) if first[w] < order(r) for j in range(i, i + width)}
        out.append((order(r), " ".join(w for j, w in enumerate(words[id(r)]) if j not in gone) if gone else r.text or ""))
    return sorted(out)


def test_passages_against_all_windows(spark):
    docs = odd_documents(spark)
    for width in (50, 12):
        got = remove_repeated_passages(docs, width)
        assert got.columns == docs.columns
        rows = [(float("-inf") if r.doc_id is None else r.doc_id, r.text or "") for r in got.collect()]
        assert sorted(rows) == expected(docs.collect(), width)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
