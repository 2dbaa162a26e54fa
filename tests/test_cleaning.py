"""Cleaning operators on rows built by the test."""

from __future__ import annotations

from statpanel.operators.cleaning import clamp_negative, conform, patch_values, replace_sentinels
from statpanel.plans.survey import zip_rows


def test_patch_values_three_ways(spark):
    rows = [("a", t, v) for t, v in enumerate([5.0, None, 7.0, None, 7.0], start=1)] + [("b", 1, 7.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    patches = spark.createDataFrame(
        [("a", "old_value", 7.0, 70.0), ("a", "position", 1.0, 50.0), ("a", "nth_missing", 2.0, 40.0)],
        "k string, mode string, match double, new_value double")
    got = {(r.k, r.t): (r.v, r.patched) for r in patch_values(df, patches, ["k"], "t", "v").collect()}
    assert got == {("a", 1): (50.0, True), ("a", 2): (None, False), ("a", 3): (70.0, True),
                   ("a", 4): (40.0, True), ("a", 5): (70.0, True), ("b", 1): (7.0, False)}


def test_sentinels_clamp_and_conform(spark):
    df = spark.createDataFrame([("///", -99), (" s ", 5), ("-", None), ("12", -1)], "t string, n long")
    out = df.select(replace_sentinels("t").alias("t"), clamp_negative("n").alias("n")).collect()
    assert [(r.t, r.n) for r in out] == [(None, 0), (None, 5), ("0", None), ("12", 0)]
    typed = conform(df, {"value": ("t", "int")}).collect()
    assert [r.value for r in typed] == [None, None, None, 12]


def test_zip_rows_pad_and_cut(spark):
    # Ragged rows made up for the test.
    rows = spark.createDataFrame([("d", 0, ["", "a", "b", "c"]), ("d", 1, ["x", "1"]),
                                  ("d", 2, ["y", "2", "3"])], "doc_id string, row_no int, cells array<string>")
    pad = {r.position: r["values"] for r in zip_rows(rows, "pad").collect()}
    cut = {r.position: r["values"] for r in zip_rows(rows, "cut").collect()}
    assert pad == {1: ["", "x", "y"], 2: ["a", "1", "2"], 3: ["b", None, "3"], 4: ["c", None, None]}
    assert cut == {1: ["", "x", "y"], 2: ["a", "1", "2"]}


def test_status_gate_modes(spark):
    from statpanel.operators.cleaning import status_gate

    # Survey rows made up for the test.
    rows = spark.createDataFrame([(1, "FINALIZADO", ["a"] * 8), (2, " finalizado ", ["a"] * 5),
                                  (3, "EN REVISIÓN", ["a"] * 8), (4, "", ["a"] * 8), (5, None, ["a"] * 3)],
                                 "id int, status string, cells array<string>")
    got = {m: sorted(r.id for r in status_gate(rows, "status", m).collect())
           for m in ("final", "non_blank", "complete")}
    assert got == {"final": [1, 2], "non_blank": [1, 2, 3], "complete": [1, 3, 4]}
    assert "status" not in status_gate(rows, "status").columns


def test_ordered_rows(spark):
    from pyspark.sql import functions as F

    from statpanel.operators.cleaning import ordered_rows

    df = spark.createDataFrame([(1, None), (2, 5), (3, 7), (4, 5)], "k int, v int")
    out = ordered_rows(df, [F.col("v").desc_nulls_last(), F.col("k")], limit=3).collect()
    assert [(r.ordinal, r.k) for r in out] == [(1, 3), (2, 2), (3, 4)]


def test_table_scan_prunes_and_filters(spark):
    from statpanel.sources.tables import table_scan

    spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, s string, v int") \
        .createOrReplaceTempView("scan_example")
    out = table_scan(spark, "scan_example", ["k", "v"], "v > 15").collect()
    assert [tuple(r) for r in out] == [(2, 20)]


def test_two_way_trend(spark):
    from statpanel.functions.formatting import trend_label

    df = spark.createDataFrame([(0.0,), (-1.0,), (2.5,)], "x double")
    assert [r[0] for r in df.select(trend_label("x", two_way=True)).collect()] == \
        ["▲ 0,00%", "▼ -1,00%", "▲ +2,50%"]
