"""Quality rules against plain counts, and both quality judges on made-up junk."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from corpus import SCHEMA, odd_documents
from pyspark.sql import functions as F

from statpanel.llm.quality_neighbours import COLUMNS, Neighbours, fit_neighbours, neighbour_scores, pair_rates, vote
from statpanel.llm.quality_rules import chi_square_quantile, drawn_together, keep_good_documents, rule_verdicts

WORDS = "the of and river stone carries over under winter table green garden reads night letter small".split()


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def labelled(spark, n=900):
    """Made-up prose (label 1) and the same prose riddled with symbols (label 0)."""
    rng, rows = random.Random(5), []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(rng.randint(60, 200))]
        bad = i % 9 == 0
        rows.append((i, " ".join(w + "$$$" * bad for w in words) + ".", "en", f"s{i % 2}", 0, str(int(not bad))))
    rows += [(n, None, None, None, None, "0"), (n + 1, "", None, None, None, "0"), rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


def test_counts(spark):
    docs = odd_documents(spark, words=80, n=40)
    got = rule_verdicts(docs).select("doc_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                     "n_repeat_words", "base_failed", "kept").collect()
    want = [(-2 ** 63 if r.doc_id is None else r.doc_id, *plain_counts(r.text)) for r in docs.collect()]
    assert sorted(tuple(r[:6]) for r in got) == sorted(want)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_rules_reject_junk_and_keep_prose(spark):
    docs = labelled(spark)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect() if r.keep == "1")


def test_neighbours_on_texts_not_learned(spark):
    docs = labelled(spark)
    labels = docs.select("doc_id", F.col("keep").cast("int").alias("good"))
    model = fit_neighbours(docs, labels.where("doc_id % 3 <> 0 or doc_id % 2 = 0"), "good", most_rows=200)
    assert len(model.labels) == 200
    scores = neighbour_scores(docs, model).join(labels.withColumnRenamed("doc_id", "doc_key"), "doc_key")
    rows = scores.where("doc_key < 900").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.7) == bool(r.good) for r in rows) / len(rows) > 0.98


def plain_vote(model, vector, voters):
    """The weighted vote of one text, by sorting all labelled vectors."""
    near = sorted(((float(v @ vector), float(label)) for v, label in zip(model.vectors, model.labels)), reverse=True)
    chosen = [(max(c, 0), label) for c, label in near if c >= near[voters - 1][0] - 1e-7]
    return sum(c * label for c, label in chosen) / sum(c for c, _ in chosen)


def test_vote_equals_sorting_all_labelled_vectors(spark):
    docs = labelled(spark, 300)
    labels = docs.select("doc_id", F.col("keep").cast("int").alias("good"))
    model = fit_neighbours(docs, labels.where("doc_id < 200"), "good")
    unit = lambda x: x / np.linalg.norm(x)
    texts = {r.doc_id: r.text for r in docs.where("doc_id < 300").collect()}
    scores = {r.doc_key: r.score for r in neighbour_scores(docs, model, voters=7).collect()}
    for i, text in texts.items():
        vector = unit(unit(pair_rates(text.encode()) * model.weights) @ model.directions)
        assert scores[i] == pytest.approx(min(max(plain_vote(model, vector, 7), 0), 1), abs=1e-4)
    assert scores[300] == scores[301] == pytest.approx(model.labels.mean())


def test_equally_near_neighbours_all_vote():
    rates = np.eye(4, COLUMNS, dtype=np.float32)
    vectors = np.eye(4, dtype=np.float32)[[0, 0, 0, 1]]
    model = Neighbours(np.ones(COLUMNS, np.float32), np.eye(COLUMNS, 4, dtype=np.float32), vectors,
                       np.array([1, 0, 0, 1], np.float32))
    assert vote(model, rates[:1], voters=1)[0] == pytest.approx(1 / 3)


def exact_estimate(x, share=0.75, floor=0.03, starts=60):
    """Minimum covariance determinant over single rows, from many random starts."""
    rng, ridge, best = np.random.default_rng(3), floor ** 2 * np.eye(x.shape[1]), None
    fit = lambda rows: (rows.mean(0), np.cov(rows.T, bias=True) + ridge)
    far = lambda mean, cov: np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
    for _ in range(starts):
        state = fit(x[rng.choice(len(x), 8, replace=False)])
        for _ in range(30):
            state = fit(x[np.argsort(far(*state))[:int(share * len(x))]])
        if best is None or np.linalg.det(state[1]) < np.linalg.det(best[1]):
            best = state
    away = far(*best)
    scale = np.median(away) / chi_square_quantile(0.5, x.shape[1])
    return fit(x[away / scale <= chi_square_quantile(0.975, x.shape[1])])


def test_outliers_equal_an_estimate_over_single_rows(spark):
    docs = labelled(spark)
    got = [r for r in rule_verdicts(docs).collect() if not r.base_failed]
    source = {r.doc_id: r.source for r in docs.collect()}
    angle = lambda part, whole: math.asin(math.sqrt(min(1, part / whole)))
    x = np.array([[math.log(r.word_chars / r.n_words), angle(r.n_symbols, r.word_chars),
                   angle(r.n_capitals, r.word_chars), angle(r.n_marks, r.word_chars)] for r in got])
    groups = np.array([source[r.doc_key] for r in got])
    everything = (len(x), *exact_estimate(x))
    for name in ("s0", "s1"):
        own = x[groups == name]
        mean, cov = drawn_together([everything, everything, (len(own), *exact_estimate(own))], 50)
        far = np.einsum("ij,jk,ik->i", own - mean, np.linalg.inv(cov), own - mean)
        mine = [r for r, g in zip(got, groups) if g == name]
        assert [r.kept for r in mine] == list(far <= chi_square_quantile(1 - 1e-12, 4))
        assert np.corrcoef(far, [r.distance for r in mine])[0, 1] > 0.99


def test_small_groups_lean_on_the_wider_group(spark):
    docs = labelled(spark)
    junk = docs.where("keep = '0' and text is not null and text <> ''").limit(3).withColumn("source", F.lit("tiny"))
    prose = docs.where("keep = '1' and doc_id > 800").limit(3).withColumn("source", F.lit("small"))
    moved = junk.unionByName(prose).withColumn("doc_id", F.col("doc_id") + 10_000)
    found = {r.doc_key: r.kept for r in rule_verdicts(docs.unionByName(moved)).where("doc_key >= 10000").collect()}
    assert sorted(found.values()) == [False] * 3 + [True] * 3
    one, wide = (1, np.ones(2), np.eye(2)), (9, np.zeros(2), 3 * np.eye(2))
    mean, cov = drawn_together([wide, one], prior=3)
    assert mean.tolist() == [0.25, 0.25] and cov.tolist() == [[2.5, 0], [0, 2.5]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert rule_verdicts(none).count() == 0
    model = fit_neighbours(none, none, "n_chars")
    assert neighbour_scores(none, model).count() == 0
    assert {r.score for r in neighbour_scores(labelled(spark, 9), model).collect()} == {0.5}
