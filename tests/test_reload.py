"""Reloads by content, and the shared monthly calendar."""

from __future__ import annotations

from datetime import date

from statpanel.operators.loads import fingerprint
from statpanel.plans.marts import side_by_side
from statpanel.session import committed_folders
from statpanel.sinks import reload_if_changed

SCHEMA = "area string, rate double"
ROWS = [("a", 1.0), ("b", None), (None, 2.0), ("b", None)]


def test_fingerprint_ignores_order_but_not_content(spark):
    def of(rows, schema=SCHEMA, parts=1):
        return fingerprint(spark.createDataFrame(rows, schema).repartition(parts)).first()

    same = of(ROWS)
    assert same == of(ROWS[::-1], parts=3) and same["rows"] == 4
    changes = [ROWS[:-1], [*ROWS[:-1], ("b", 0.0)], [*ROWS[:-1], ("a", 1.0)], []]
    assert len({same, *map(of, changes), of(ROWS, "area string, price double")}) == 6
    texts = "a string, b string"
    assert of([("x", None)], texts) != of([(None, "x")], texts)


def test_one_changed_value_reloads(spark, scratch_dir):
    def load(rows):
        return reload_if_changed(spark.createDataFrame(rows, SCHEMA), scratch_dir)

    def versions():
        return len(committed_folders(spark, f"{scratch_dir}/rows/v*"))

    first = load(ROWS)
    assert versions() == 1
    load(ROWS[::-1])
    assert versions() == 1
    changed = load([("a", 1.5), *ROWS[1:]])
    assert versions() == 2
    assert sorted(changed.collect(), key=str) == sorted(spark.createDataFrame([("a", 1.5), *ROWS[1:]], SCHEMA).collect(), key=str)
    assert first.where("rate = 1.0").count() == 1  # the earlier result stays readable
    assert load([]).count() == 0 and versions() == 3


def test_monthly_calendar_spans_all_values(spark):
    a = spark.createDataFrame([(date(2020, 1, 1), None), (date(2020, 2, 1), 5), (date(2020, 5, 1), 7)], "period date, jobs long")
    b = spark.createDataFrame([(date(2020, 4, 1), 1.5), (date(2020, 6, 1), None)], "period date, fx double")
    got = [tuple(r) for r in side_by_side([a, b], "period").orderBy("period").collect()]
    assert got == [(date(2020, 2, 1), 5, None), (date(2020, 3, 1), None, None), (date(2020, 4, 1), None, 1.5), (date(2020, 5, 1), 7, None)]
    assert side_by_side([a.limit(0), b.limit(0)], "period").count() == 0
