"""Poverty lines on baskets and sheets made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from statpanel.plans.poverty import estimate_region, published_baskets, with_price_levels

D = dt.date


def test_estimated_region_and_price_levels(spark):
    months = [D(2023, m, 1) for m in range(7, 13)] + [D(2024, 1, 1)]
    rows = []
    for i, p in enumerate(months):
        rows.append(("w", 2, "cba", p, 100.0 + 10 * i, 7.0))  # driver region
        rows.append(("w", 4, "cba", p, 80.0 + 8 * i if i < 6 else 999.0, None))
    baskets = spark.createDataFrame(rows, "doc_id string, region_id int, basket string, period date, adult double, household double")
    cpi = spark.createDataFrame([(4, D(2023, 12, 1), 200.0), (4, D(2023, 11, 1), 190.0), (2, D(2024, 1, 1), 300.0)],
                                "region_id int, period date, value double")
    lines = with_price_levels(estimate_region(baskets, 4, 2, "2023-12-01"), cpi)
    out = {(r.region_id, r.period): r for r in lines.collect()}
    assert len(out) == 14
    jan = out[(4, D(2024, 1, 1))]
    # Base sums: target 80+88+...+120 = 600, driver 100+...+150 = 750; driver in January 160.
    assert jan.estimated and jan.adult == pytest.approx(160 * 600 / 750)
    assert jan.household == pytest.approx(jan.adult * 3.09)
    assert jan.mom == pytest.approx(jan.adult / 120.0 - 1) and jan.ytd == pytest.approx(jan.adult / 120.0 - 1)
    assert jan.cpi_period == D(2023, 12, 1) and jan.cpi == 200.0
    assert jan.cpi_mom == pytest.approx(200 / 190 - 1) and jan.cpi_yoy is None
    dec = out[(4, D(2023, 12, 1))]
    assert not dec.estimated and dec.adult == 120.0
    july = out[(2, D(2023, 7, 1))]
    assert july.cpi_period == D(2024, 1, 1) and july.household == 7.0


def test_sheets_meet_by_month(spark):
    cells = [("w", 0, 7, 0, "45292"), ("w", 0, 7, 1, "1.000,5"), ("w", 0, 7, 3, "2.000"), ("w", 0, 8, 0, "45323"), ("w", 0, 8, 1, "3"),
             ("w", 3, 7, 0, "45323"), ("w", 3, 7, 2, "9"), ("w", 4, 7, 0, "45292"), ("w", 4, 7, 1, "900"), ("w", 4, 7, 2, "1.800")]
    got = published_baskets(spark.createDataFrame(cells, "doc_id string, sheet int, row int, col int, text string"))
    rows = {(r.region_id, r.basket, r.period.month): (r.adult, r.household) for r in got.collect()}
    assert rows[(2, "cba", 1)] == (1000.5, None) and rows[(2, "cbt", 1)] == (2000.0, None)
    assert rows[(2, "cba", 2)] == (3.0, 9.0) and rows[(4, "cbt", 1)] == (1800.0, None)
    assert rows[(4, "cba", 2)] == (None, None)
