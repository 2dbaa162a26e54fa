"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from corpus import SCHEMA

from statpanel.llm.spelling import frequent_words, spelling_forms, word_runs

WORDS = "word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int], times: float) -> list[tuple]:
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [x for x in counts if one_edit(w, x)]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= times * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("block", [4096, 7])
def test_forms_against_all_pairs(spark, block):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(500)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "𐍈𐍈a", "𐍈a"}
    counts = {w: rng.choice([5, 5, 6, 25, 30, 125, 700]) for w in sorted(words)}
    got = spelling_forms(spark.createDataFrame(list(counts.items()), WORDS), times=5, block=block)
    assert sorted(map(tuple, got.collect())) == expected(counts, 5)


def test_words_of_documents(spark):
    texts = ["Straße STRASSE Ächte×x short  overlong-words ÀÉîô", None, "", "Overlong\noverlong " * 3, "z" * 200_000]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)] + [(None, "repeat", *[None] * 4)] * 2, SCHEMA)
    plain = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    want = Counter(r.translate(plain) for t in texts + ["repeat"] * 2 for r in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    got = dict(map(tuple, frequent_words(word_runs(docs, 6), 6, 1).collect()))
    assert got == want
    assert dict(map(tuple, frequent_words(word_runs(docs, 6), 6, 2).collect())) == {w: n for w, n in want.items() if n > 1}


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], WORDS)).count() == 0
