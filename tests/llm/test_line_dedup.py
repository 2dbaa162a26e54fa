"""Shared lines against a plain loop over all lines."""

from __future__ import annotations

from collections import defaultdict

from corpus import SCHEMA, odd_documents

from statpanel.llm.line_dedup import drop_shared_lines

BLANKS = " \t\n\v\f\r"


def expected(rows, min_chars, min_docs):
    holders = defaultdict(set)
    order = lambda r: float("-inf") if r.doc_id is None else r.doc_id
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    for r in rows:
        for line in (r.text or "").split("\n"):
            holders[key(line)].add(order(r))
    shared = {k: max(v) for k, v in holders.items() if len(k) >= min_chars and len(v) >= min_docs}
    return sorted((order(r), "\n".join(x for x in (r.text or "").split("\n")
                                       if shared.get(key(x), order(r)) == order(r))) for r in rows)


def test_shared_lines_against_a_loop(spark):
    docs = odd_documents(spark)
    for chars, shared in ((40, 5), (3, 2), (1, 3)):
        got = drop_shared_lines(docs, chars, shared)
        assert got.columns == docs.columns
        rows = [(float("-inf") if r.doc_id is None else r.doc_id, r.text or "") for r in got.collect()]
        assert sorted(rows) == expected(docs.collect(), chars, shared)


def test_a_line_that_fills_many_partitions(spark):
    line = "one line that every document of this test holds in full"
    docs = spark.createDataFrame([(i, f"{line}\n{i}", None, None, None, None) for i in range(400)], SCHEMA)
    kept = [r.doc_id for r in drop_shared_lines(docs).collect() if line in r.text]
    assert kept == [399]


def test_no_documents(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
