"""Properties: parsers agree with a plain Python reading on generated text,
deflating by an index of 100 changes nothing, the wide regional table unpivots
back to the panel, and load policies are idempotent."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statpanel.functions.parsing import parse_number_es, parse_percent_es
from statpanel.operators.loads import append_after_max, both_sides, new_keys, upsert
from statpanel.plans import cpi
from statpanel.plans.retail import real_sales

ES = re.compile(r"^(\$\s*)?-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?$")


def py_number(text):
    if text is None:
        return None
    t = text.strip()
    if not ES.match(t):
        return None
    return float(re.sub(r"^\$\s*", "", t).replace(".", "").replace(",", "."))


def py_percent(text):
    if text is None:
        return None
    t = text.strip()
    m = re.match(r"^(-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?)\s*%$", t)
    return float(m.group(1).replace(".", "").replace(",", ".")) / 100 if m else None


numberish = st.one_of(
    st.from_regex(r"\A\$? ?-?[0-9]{1,3}(\.[0-9]{3}){0,3}(,[0-9]{1,4})?\Z", fullmatch=True),
    st.from_regex(r"\A-?[0-9]{1,7}(,[0-9]{1,3})? ?%?\Z", fullmatch=True),
    st.text(alphabet=" 0123456789.,$%-s/", max_size=12))


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numberish, min_size=1, max_size=40))
def test_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_number_es("t").alias("n"), parse_percent_es("t").alias("p")).collect()
    for t, r in zip(texts, rows):
        want_n, want_p = py_number(t), py_percent(t)
        assert (r.n is None) == (want_n is None), t
        assert (r.p is None) == (want_p is None), t
        if want_n is not None:
            assert r.n == pytest.approx(want_n), t
        if want_p is not None:
            assert r.p == pytest.approx(want_p), t


def test_deflating_by_100_is_identity(spark):
    import datetime as dt

    months = [dt.date(2024, m, 1) for m in (1, 2)]
    subs = [1, 4, 5, 6, 7, 9, 10, 13, 15, 17, 26, 38, 43, 45]
    cpi_rows = [(p, a, a, s, 100.0) for p in months for a in range(2, 8) for s in subs]
    panel = spark.createDataFrame(cpi_rows, "period date, area_id long, region_id int, "
                                            "subdivision_id int, value double")
    sales = spark.createDataFrame([("d", 10, 4, p, m, 123.45) for p in months
                                   for m in ("total", "electronics", "cleaning")],
                                  "doc_id string, province_id int, region_id int, period date, "
                                  "measure string, value double")
    out = real_sales(sales, panel).collect()
    assert len(out) == 6 and all(r.real_value == pytest.approx(r.value) for r in out)


def test_wide_regions_unpivot_to_panel(spark, small_dir):
    wide = cpi.cpi_regions_wide(spark, small_dir)
    long = wide.unpivot("period", [f"area_{a}" for a in range(1, 8)], "area", "value") \
        .where(F.col("value").isNotNull()) \
        .select("period", F.regexp_extract("area", r"(\d+)", 1).cast("long").alias("area_id"), "value")
    panel = cpi.cpi_panel(cpi.read_table(spark, small_dir, "cpi_values"),
                          cpi.read_table(spark, small_dir, "cpi_hierarchy")) \
        .where((F.col("subdivision_id") == 1) & F.col("area_id").between(1, 7)
               & F.col("value").isNotNull()).select("period", "area_id", "value")
    assert sorted(long.collect()) == sorted(panel.collect())


def test_load_policies_are_idempotent(spark):
    target = spark.createDataFrame([("a", 1, 1.0), ("a", 3, 3.0)], "s string, d int, v double")
    batch = spark.createDataFrame([("a", 2, 2.0), ("a", 4, 4.0), ("b", 1, 1.0)], "s string, d int, v double")
    once = target.unionByName(append_after_max(both_sides(target, batch, ["s", "d"]), ["s"], "d"))
    assert append_after_max(both_sides(once, batch, ["s", "d"]), ["s"], "d").count() == 0
    once = target.unionByName(new_keys(batch, target, ["s", "d"]))
    assert new_keys(batch, once, ["s", "d"]).count() == 0
    merged = upsert(both_sides(target, batch, ["s", "d"]), ["v"]).drop("status")
    again = upsert(both_sides(merged, batch, ["s", "d"]), ["v"])
    assert {r.status for r in again.collect()} <= {"unchanged", "kept"}
