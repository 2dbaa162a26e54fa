"""As-of matches against a search of all pairs, and numbering without gaps."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from statpanel.operators.cleaning import ordered_rows
from statpanel.operators.ranges import asof_match

DAY0 = dt.date(2020, 1, 1)


def best(day, candidates, direction, tolerance):
    """(date, value) of the match among (date, value) rows."""
    if day is None:
        return None, None
    usable = [c for c in candidates if c[0] is not None and (direction == "nearest" or c[0] <= day)]
    usable = [c for c in usable if tolerance is None or abs((c[0] - day).days) <= tolerance]
    if not usable:
        return None, None
    nearest = min(usable, key=lambda c: (abs((c[0] - day).days), c[0]))[0]
    return nearest, max(v for d, v in usable if d == nearest)


@pytest.mark.parametrize("direction, tolerance", [("nearest", None), ("nearest", 3), ("backward", None), ("backward", 2)])
@pytest.mark.parametrize("keyed", [False, True])
def test_matches_against_all_pairs(spark, keyed, direction, tolerance):
    rng = random.Random(4)
    some_day = lambda: rng.choice([None, *[DAY0 + dt.timedelta(rng.choice([rng.randint(0, 60), rng.randint(0, 900)]))] * 9])
    # A third of all left rows falls on one day.
    left = [(i, rng.choice(["a", "b", "only left", None]), DAY0 if i % 3 == 0 else some_day()) for i in range(300)]
    right = [(rng.choice(["a", "b", "only right", None]), some_day(), rng.randint(0, 99)) for _ in range(60)]
    left += left[:5]
    got = asof_match(spark.createDataFrame(left, "id int, k string, day date"),
                     spark.createDataFrame(right, "k string, found date, v int").drop(*([] if keyed else ["k"])),
                     "day", "found", ["k"] if keyed else [], direction, tolerance)
    assert got.columns == ["id", "k", "day", "found", "v"]
    want = [(i, k, d, *best(d, [(f, v) for key, f, v in right if not keyed or key == k is not None or (key == k and k)],
                            direction, tolerance)) for i, k, d in left]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_unknown_direction(spark):
    table = spark.createDataFrame([(DAY0,)], "day date")
    with pytest.raises(ValueError):
        asof_match(table, table, "day", "day", direction="forward")


def test_numbering_all_rows(spark):
    table = spark.range(5000).select((F.col("id") * 7919 % 5000 % 700).alias("v"), "id").repartition(9)
    rows = ordered_rows(table, [F.col("v").desc(), "id"]).collect()
    assert [(r.v, r.id) for r in sorted(rows, key=lambda r: r.ordinal)] == sorted(((r.v, r.id) for r in rows), key=lambda x: (-x[0], x[1]))
    assert sorted(r.ordinal for r in rows) == list(range(1, 5001))
    assert ordered_rows(table.where("id < 0"), ["v"]).count() == 0
    plan = ordered_rows(table, ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
