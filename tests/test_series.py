"""Window operators checked with hand-computed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statpanel.operators.series import (compound_rates, first_per_key, parallel_rankings,
                                        period_changes, ratio_extrapolate, zscore_by_group)

D = dt.date


def test_minimum_wage_changes(spark):
    # Minimum-wage levels: May 2024 against April 2024, May 2023 and December 2023.
    rows = [(D(2024, 5, 1), 234315.12), (D(2024, 4, 1), 221052.0), (D(2023, 5, 1), 84512.0),
            (D(2023, 12, 1), 156000.0)]
    df = spark.createDataFrame([("smvm", *r) for r in rows], "k string, period date, v double")
    out = period_changes(df, ["k"], "period", "v").where("period = '2024-05-01'").first()
    assert out.mom_pct == pytest.approx(6.0000, abs=1e-4)
    assert out.yoy_pct == pytest.approx(177.2566, abs=1e-4)
    assert out.ytd_pct == pytest.approx(50.2020, abs=1e-4)


def test_gap_is_not_bridged(spark):
    df = spark.createDataFrame([("a", D(2024, 1, 1), 100.0), ("a", D(2024, 3, 1), 110.0)],
                               "k string, period date, v double")
    out = period_changes(df, ["k"], "period", "v", bases=("mom",)).orderBy("period").collect()
    assert [r.mom_pct for r in out] == [None, None]


def test_ytd_without_december_is_null(spark):
    df = spark.createDataFrame([("a", D(2023, 11, 1), 90.0), ("a", D(2024, 1, 1), 100.0),
                                ("a", D(2024, 2, 1), 101.0)], "k string, period date, v double")
    out = period_changes(df, ["k"], "period", "v", bases=("ytd",)).collect()
    assert all(r.ytd_pct is None for r in out)


def test_zero_and_null_bases(spark):
    df = spark.createDataFrame([("a", D(2024, 1, 1), 0.0), ("a", D(2024, 2, 1), 5.0),
                                ("a", D(2024, 3, 1), None), ("a", D(2024, 4, 1), 7.0)],
                               "k string, period date, v double")
    out = period_changes(df, ["k"], "period", "v", bases=("mom",), diffs=True).orderBy("period").collect()
    assert [r.mom_pct for r in out] == [None, None, None, None]
    assert [r.mom_diff for r in out] == [None, 5.0, None, None]


def test_compound_rates_resume_after_null(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, None), ("a", 3, 10.0)], "k string, t int, r double")
    out = compound_rates(df, ["k"], "t", "r").orderBy("t").collect()
    assert out[0].compounded_pct == pytest.approx(10.0)
    assert out[1].compounded_pct is None
    assert out[2].compounded_pct == pytest.approx(21.0)


def test_compounded_monthly_changes_give_ytd(spark):
    levels = [100.0, 103.0, 101.5, 108.0, 110.0]
    rows = [("a", D(2023, 12, 1) if i == 0 else D(2024, i, 1), v) for i, v in enumerate(levels)]
    df = spark.createDataFrame(rows, "k string, period date, v double")
    ch = period_changes(df, ["k"], "period", "v", bases=("mom", "ytd"))
    out = compound_rates(ch, ["k"], "period", "mom_pct").orderBy("period").collect()
    for r in out[1:]:
        assert r.compounded_pct == pytest.approx(r.ytd_pct)


def test_ratio_extrapolate(spark):
    # Base months: target sums to 480 and driver to 600; a new driver value of 150 gives 120.
    t_rows = [(9, D(2023, m, 1), 80.0, 1) for m in range(7, 13)]
    d_rows = [(1, D(2023, m, 1), 100.0) for m in range(7, 13)] + [(1, D(2024, 1, 1), 150.0)]
    target = spark.createDataFrame(t_rows, "area_id long, period date, target_value double, driver_key long")
    driver = spark.createDataFrame(d_rows, "driver_key long, period date, driver_value double")
    out = ratio_extrapolate(target, driver, ["area_id"], "period", "2023-12-01").collect()
    assert len(out) == 1 and out[0].estimated_value == pytest.approx(120.0)
    assert out[0].observed_value is None


def test_first_per_key_uses_file_order(spark):
    df = spark.createDataFrame([("v", 3, "c"), ("v", 1, "a"), ("v", 2, "b"), ("w", 5, None)],
                               "k string, file_row int, x string")
    got = {r.k: r.x for r in first_per_key(df, ["k"], ["file_row"]).collect()}
    assert got == {"v": "a", "w": None}


def test_zscore_small_groups(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 3.0), ("h", 5.0), ("c", 2.0), ("c", 2.0)],
                               "g string, v double")
    got = sorted((r.g, r.zscore) for r in zscore_by_group(df, ["g"], "v").collect())
    assert got[0][1] is None and got[1][1] is None
    assert got[2] == ("g", pytest.approx(-0.7071067811865475))
    assert got[4][1] is None


def test_parallel_rankings(spark):
    df = spark.createDataFrame([("a", "x", 3.0, 1.0), ("a", "y", 2.0, 5.0), ("a", "z", None, 5.0)],
                               "k string, label string, m1 double, m2 double")
    out = parallel_rankings(df, ["k"], "label", ["m1", "m2"]).orderBy("rank").collect()
    assert [(r.m1_label, r.m2_label) for r in out] == [("x", "y"), ("y", "z"), ("z", "x")]


def test_changes_do_not_depend_on_partitioning(spark):
    rows = [("s%d" % (i % 5), D(2020 + i // 12 % 4, i % 12 + 1, 1), float(i * 7 % 13 + 1))
            for i in range(240)]
    df = spark.createDataFrame(rows, "k string, period date, v double").dropDuplicates(["k", "period"])
    a = period_changes(df, ["k"], "period", "v").collect()
    b = period_changes(df.repartition(7).orderBy(F.rand(3)), ["k"], "period", "v").collect()
    key = lambda r: (r.k, r.period)
    assert sorted(a, key=key) == sorted(b, key=key)
