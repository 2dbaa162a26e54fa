"""Graph search against brute force: recall, exact scores, ties and odd vectors."""

from __future__ import annotations

import numpy as np

from statpanel.llm.vector_search import build_index, nearest_vectors, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 24))
    vectors = (centres[rng.integers(0, 6, 3000)] * 0.7 + rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[500:900] = vectors[500]  # many equal rows
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(3000, None, None), (3001, [0.0] * 24, None), (3002, [float("nan")] * 24, None), (3003, [1.0, None] * 12, None),
             (3050, [1.0, 2.0], None), (3051, [2.0, 4.0], None), (3052, [], None)]
    table = usable_vectors(spark.createDataFrame(rows, SCHEMA))
    got = nearest_vectors(build_index(table, shard_rows=900), table.where("vec_id % 50 = 0"), block_rows=30).collect()
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 3000, 50):
        cosines = np.round(unit @ unit[q], 12)
        cosines[q] = -2
        want = np.lexsort((np.arange(3000), -cosines))[:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], unit[[r.vec_id for r in mine]] @ unit[q])
        hits += len(set(want) & {r.vec_id for r in mine})
        total += 5
        if q in range(500, 900):
            assert [r.vec_id for r in mine] == [i for i in range(500, 506) if i != q][:5]
    assert hits / total > 0.95
    assert [(r.query_id, r.vec_id) for r in got if r.query_id >= 3000] == [(3050, 3051)]


def test_no_vectors(spark):
    table = usable_vectors(spark.createDataFrame([], SCHEMA))
    assert nearest_vectors(build_index(table), table).count() == 0


def test_repeated_ids_are_one_candidate(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(120, 8)).astype(np.float32)
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    rows += [rows[50]] * 2 + [rows[35]] * 9 + [(7, vectors[8].tolist(), None)] * 2  # id 7 has a second vector
    table = usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = nearest_vectors(build_index(table, shard_rows=40), table.where("vec_id in (50, 8, 7)")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    own = {i: unit[[i]] for i in range(120)} | {7: unit[[7, 8]]}
    for q in (50, 8, 7):
        near = sorted((-round(float((own[q] @ own[i].T).max()), 12), i) for i in range(120) if i != q)[:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r.vec_id for r in mine] == [i for _, i in near]
