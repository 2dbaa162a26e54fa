"""Load policies, joins and aggregates on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statpanel.operators.joins import join_on_keys, restrict_to_span, zip_by_position
from statpanel.operators.ranges import asof_match
from statpanel.operators.loads import (append_after_max, append_tail, both_sides, latest_per_key,
                                       multiset_difference_counts, new_keys, replace_keys,
                                       replace_partitions, upsert)
from statpanel.plans.cpi import weighted_index

D = dt.date


def test_latest_per_key_is_order_free(spark):
    rows = [("k", 1, 5.0), ("k", 2, None), ("k", 2, 3.0), ("k", 2, 3.0), ("j", 1, None)]
    df = spark.createDataFrame(rows, "key string, ts int, v double")
    a = latest_per_key(df, ["key"], ["ts", "v"]).collect()
    b = latest_per_key(df.orderBy(F.rand(1)).repartition(3), ["key"], ["ts", "v"]).collect()
    assert sorted(a) == sorted(b)
    assert {r.key: (r.ts, r.v) for r in a} == {"k": (2, 3.0), "j": (1, None)}


def test_new_keys_and_replace_keys(spark):
    target = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0)], "s string, d int, v double")
    batch = spark.createDataFrame([("a", 2, 9.0), ("a", 3, 3.0)], "s string, d int, v double")
    assert [tuple(r) for r in new_keys(batch, target, ["s", "d"]).collect()] == [("a", 3, 3.0)]
    got = sorted(tuple(r) for r in replace_keys(target, batch, ["s", "d"]).collect())
    assert got == [("a", 1, 1.0), ("a", 2, 9.0), ("a", 3, 3.0)]


def test_append_after_max(spark):
    target = spark.createDataFrame([("a", 5), ("b", 2)], "s string, d int")
    batch = spark.createDataFrame([("a", 4), ("a", 6), ("b", 3), ("c", 1)], "s string, d int")
    got = sorted(tuple(r) for r in append_after_max(both_sides(target, batch, ["s", "d"]), ["s"], "d").collect())
    assert got == [("a", 6), ("b", 3), ("c", 1)]


def test_append_tail_count_based(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2)], "s string, d int")
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1)], "s string, d int")
    shrunk = spark.createDataFrame([("a", 1)], "s string, d int")
    assert sorted(tuple(r) for r in append_tail(both_sides(target, batch, ["s", "d"]), ["s"], "d").collect()) == \
        [("a", 3), ("b", 1)]
    assert append_tail(both_sides(target, shrunk, ["s", "d"]), ["s"], "d").count() == 0


def test_replace_partitions(spark):
    target = spark.createDataFrame([(2020, 1, 1.0), (2021, 1, 1.0), (2021, 2, 1.0)], "y int, k int, v double")
    batch = spark.createDataFrame([(2020, 1, 5.0), (2021, 1, 1.0), (2022, 1, 1.0)], "y int, k int, v double")
    got = sorted(tuple(r) for r in replace_partitions(both_sides(target, batch, ["y", "k"]), F.col("y")).collect())
    assert got == [(2020, 1, 1.0, False), (2021, 1, 1.0, True), (2022, 1, 1.0, True)]


def test_replace_partitions_shuffles_only_the_counts(spark):
    rows = [(2020, 1, (1.0,), (5.0,)), (2021, 1, (1.0,), None), (2021, 2, (1.0,), (2.0,)), (None, 1, None, (3.0,))]
    sides = spark.createDataFrame(rows, "y int, k int, stored struct<v: double>, batch struct<v: double>")
    decided = replace_partitions(sides, F.col("y"))
    plan = decided._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in decided.collect()} == {(2020, 1, 1.0, False), (2021, 2, 2.0, True), (None, 1, 3.0, True)}


def test_upsert_statuses(spark):
    target = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None)], "k int, v double")
    batch = spark.createDataFrame([(2, 2.0), (3, None), (1, None), (4, 4.0)], "k int, v double")
    got = {r.k: (r.v, r.status) for r in upsert(both_sides(target, batch, ["k"]), ["v"]).collect()}
    assert got == {1: (None, "updated"), 2: (2.0, "unchanged"), 3: (None, "unchanged"),
                   4: (4.0, "inserted")}
    kept = upsert(both_sides(target, batch.where("k = 4"), ["k"]), ["v"]).where("status = 'kept'").count()
    assert kept == 3


def test_loads_are_idempotent(spark):
    target = spark.createDataFrame([("a", 1, 1.0)], "s string, d int, v double")
    batch = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 3.0)], "s string, d int, v double")
    once = replace_keys(target, batch, ["s", "d"])
    twice = replace_keys(once, batch, ["s", "d"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_null_safe_keys(spark):
    left = spark.createDataFrame([(1, None, "x"), (1, "03", "y")], "d int, s string, a string")
    right = spark.createDataFrame([(1, None, 5)], "d int, s string, n int")
    got = sorted(join_on_keys(left, right, ["d", "s"], "left").collect(), key=lambda r: str(r.s))
    assert [(r.s, r.n) for r in got] == [("03", None), (None, 5)]


def test_multiset_difference(spark):
    a = spark.createDataFrame([("d", 1, 1.0), ("d", 1, 1.0), ("d", 2, 2.0)], "g string, k int, v double")
    b = spark.createDataFrame([("d", 1, 1.0), ("d", 2, 3.0)], "g string, k int, v double")
    r = multiset_difference_counts(a, b, ["g"], ["k", "v"]).first()
    assert (r.only_left, r.only_right) == (2, 1)


def test_asof_nearest_ties_to_earlier(spark):
    # Left at day 2 with right rows at days 1 and 3: the earlier one wins the tie.
    left = spark.createDataFrame([(D(2024, 1, 2),), (D(2023, 12, 1),), (D(2024, 3, 30),)], "day date")
    right = spark.createDataFrame([(D(2024, 1, 1), 1.0), (D(2024, 1, 3), 3.0)], "rd date, x double")
    got = {r.day: (r.rd, r.x) for r in asof_match(left, right, "day", "rd").collect()}
    assert got[D(2024, 1, 2)] == (D(2024, 1, 1), 1.0)
    assert got[D(2023, 12, 1)] == (D(2024, 1, 1), 1.0)
    assert got[D(2024, 3, 30)] == (D(2024, 1, 3), 3.0)


def test_asof_nearest_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    lefts = [(D(2020, 1, 1) + dt.timedelta(days=rnd.randrange(900)),) for _ in range(300)]
    rights = sorted({D(2020, 1, 1) + dt.timedelta(days=rnd.randrange(1000)) for _ in range(25)})
    left = spark.createDataFrame(lefts, "day date")
    right = spark.createDataFrame([(d, float(i)) for i, d in enumerate(rights)], "rd date, x double")
    got = sorted((r.day, r.rd) for r in asof_match(left, right, "day", "rd").collect())
    want = sorted((d, min(rights, key=lambda r: (abs((d - r).days), r))) for (d,) in lefts)
    assert got == want


def test_asof_empty_right(spark):
    left = spark.createDataFrame([(D(2024, 1, 2),)], "day date")
    right = spark.createDataFrame([], "rd date, x double")
    r = asof_match(left, right, "day", "rd").first()
    assert r.rd is None and r.x is None


def test_restrict_to_span(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "t int")
    other = spark.createDataFrame([(4,), (9,)], "t int")
    assert sorted(r.t for r in restrict_to_span(df, "t", other, "t").collect()) == [5, 9]
    empty = spark.createDataFrame([], "t int")
    assert restrict_to_span(df, "t", empty, "t").count() == 0


def test_zip_by_position(spark):
    a = spark.createDataFrame([("d", 0, "x"), ("d", 1, "y"), ("d", 2, "z")], "doc string, row int, a string")
    b = spark.createDataFrame([("d", 0, 1), ("d", 1, 2)], "doc string, row int, b int")
    assert zip_by_position([a, b], ["doc"], "row", "full").count() == 3
    assert zip_by_position([a, b], ["doc"], "row", "inner").count() == 2


def test_weighted_index_all_at_100(spark):
    weights = {2: 0.447, 3: 0.342, 4: 0.045, 5: 0.069, 6: 0.052, 7: 0.046}
    panel = spark.createDataFrame([(a, D(2024, 1, 1), 100.0) for a in weights],
                                  "area_id long, period date, value double")
    raw = weighted_index(panel, weights, ["period"]).first().value
    norm = weighted_index(panel, weights, ["period"], normalize=True).first().value
    assert raw == pytest.approx(100.1) and norm == pytest.approx(100.0)
    missing = weighted_index(panel.where("area_id <> 7"), weights, ["period"]).first().value
    assert missing is None
