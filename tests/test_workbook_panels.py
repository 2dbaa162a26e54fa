"""Workbook panels on small sheets (all names and figures made up for the
test), and the dashboard against the jobs it brings together."""

from __future__ import annotations

import datetime as dt

import pytest

from statpanel.plans import workbook_panels as panels
from statpanel.plans.dashboard import province_dashboard
from statpanel.plans.retail import real_retail_sales, retail_reload_if_grown

D = dt.date


@pytest.fixture(scope="module")
def geo(spark):
    return spark.createDataFrame([(1, "Total del país"), (6, "Valle Hondo"), (18, "San Ámbar")],
                                 "province_id int, province_name string")


def cells_of(spark, sheets, doc="w.xlsx"):
    """``sheets``: number -> {row: [texts]}, None where there is no cell."""
    data = [(doc, s, r, c, t) for s, rows in sheets.items() for r, texts in rows.items()
            for c, t in enumerate(texts) if t is not None]
    return spark.createDataFrame(data, "doc_id string, sheet int, row int, col int, text string")


def test_employment(spark, geo):
    workers = ["Período", "Privado", "Público", "Casas", "Autónomos", "Mono", "Social", "Total"]
    cells = cells_of(spark, {
        13: {1: ["Período", "VALLE\nHONDO ", "SAN ÁMBAR", "Total"], 2: ["ene-09", "1,5", "2", "3,5"],
             3: ["??", "1,6", None, "3,6"], 5: ["Nota"]},
        14: {1: ["Período", "SAN ÁMBAR", "VALLE HONDO", "Total"], 2: ["ene-09", "2,1", "1,4", "3,5"]},
        3: {1: workers, 2: ["ene-12", "60", "20", "5", "5", "5", "5", "100"], 3: ["", "66", "20", "5", "5", "5", "4", "110"]},
        4: {1: workers, 2: ["ene-12", "61"]}})
    records = panels.employment_records(cells, geo)
    got = {(r.record_type, r.province_id, r.period): (r.jobs, r.adjusted_jobs) for r in records.collect()}
    assert got[(1, 6, D(2009, 1, 1))] == (1.5, 1.4) and got[(1, 18, D(2009, 1, 1))] == (2.0, 2.1)
    assert got[(1, 6, D(2009, 2, 1))] == (1.6, None) and got[(1, 1, D(2009, 2, 1))] == (3.6, None)
    assert (1, 18, D(2009, 2, 1)) not in got and got[(2, 1, D(2012, 1, 1))] == (60.0, 61.0)
    february = panels.national_employment(records).where("period = '2012-02-01'").first()
    assert february.total_mom_pct == pytest.approx(10.0) and february.private_mom_pct == pytest.approx(10.0)
    assert (february.private_share_pct, february.public_share_pct) == (60.0, 18.1)


def test_activity(spark):
    cells = cells_of(spark, {
        0: {4: ["Período", None, "Agro", "Pesca"], 5: ["2004", "Enero", "100", "200"], 6: [None, "Febrero", "110", "190"], 7: ["Fuente"]},
        1: {4: ["Período"], 5: [None, "Febrero", "101,5", None, "1", "2,3"], 6: ["Nota"]}})
    got = {(r.sector, r.period): r for r in panels.sector_activity(cells).where("value is not null").collect()}
    agro, fish = got[("Agro", D(2004, 2, 1))], got[("Pesca", D(2004, 2, 1))]
    assert (agro.mom_pct, fish.mom_pct) == (pytest.approx(10.0), pytest.approx(-5.0))
    assert (agro.mom_rank, fish.mom_rank, agro.yoy_rank) == (1, 2, None)
    assert got[("general", D(2004, 2, 1))].published_mom_pct == 2.3 and len(got) == 5


def test_industry(spark):
    head = {4: [None, None, None, "General", "Rama 04"], 6: ["2016"], 9: ["2017"]}
    cells = cells_of(spark, {
        2: head | {7: [None, "Noviembre", None, "100", "50"], 8: [None, "Diciembre", None, "102", "49"], 10: [None, "Enero", None, "51", None]},
        3: head | {8: [None, "Diciembre", None, "///"], 10: [None, "Enero", None, "-1,5"]},
        5: {0: ["Fecha", "General", "Textil"], 1: ["[fecha]"], 2: ["sept-2022", "5,7%", None, None, None, None, None, "FINALIZADO"],
            3: ["Oct-2022", "1,0%"]}})
    got = {(r.area, r.series, r.period): r for r in panels.industry_series(cells).collect()}
    january = got[("country", "General", D(2017, 1, 1))]
    assert (january.level, january.published_yoy_pct) == (51.0, -1.5) and january.mom_pct == pytest.approx(-50.0)
    assert got[("country", "Rama 04", D(2016, 12, 1))].mom_pct == pytest.approx(-2.0)
    assert [(k, r.published_yoy_pct) for k, r in got.items() if k[0] == "province"] == [(("province", "General", D(2022, 9, 1)), 5.7)]


def test_airports(spark):
    cells = cells_of(spark, {0: {
        1: [None, "ver TABLA 11"], 3: [None, "TABLA 10", "Vuelos"], 4: [None, None, "43466"], 5: [None, "Alto", "9"],
        7: [None, "TABLA 11", "Pasajeros"], 8: [None, None, "43466", None, "43497"], 9: [None, "Alto ", "1,5", None, "2"],
        10: [None, "Seco", "0,25", None, "///"], 11: [None, "Total", "1,75", None, "2"]}})
    rows = panels.passengers_by_airport(cells, [("Seco", 250.0, 300.0), ("Alto", 250.0, 1.0)]).collect()
    assert {(r.airport, r.period.month): r.passengers for r in rows} == {("Alto", 1): 1500.0, ("Alto", 2): 2000.0, ("Seco", 1): 300.0}
    assert [r.published for r in rows if r.patched] == [250.0]


def test_construction(spark, geo):
    cells = cells_of(spark, {
        0: {4: [None, "San Ámbar ", "Total"], 5: ["40179", "417", "20.999", "...", "1,0"], 7: ["Fuente"]},
        1: {4: [None, "San Ámbar", "Total"], 6: ["40179", "6.198", "374.531", "-4,4", "2", "3", "-1,6", "5", "6"]}})
    got = {r.province_id: tuple(r)[2:] for r in panels.construction_series(cells, geo).collect()}
    day = D(2010, 1, 1)
    assert got == {18: (day, 417.0, None, 6198.0, -4.4, 2.0, 3.0), 1: (day, 20999.0, 1.0, 374531.0, -1.6, 5.0, 6.0)}


def test_census(spark):
    cells = cells_of(spark, {
        0: {0: ["Cód.", "Provincia", "Cód.", "Departamento", "2010", "2011"], 1: [None, "Total del país", None, None, "3.000", "3.100"],
            2: ["6", "Valle", "6", "Valle", "1.000", None], 3: ["6", "Valle", "6007", "Norte", "400", "410"]},
        1: {0: ["Código", "Departamento", "Hogares", "Mujeres"], 1: ["6007", "Norte", "10", "52,5%"], 2: ["6014", "Sur", "-", "7"],
            3: ["6021", "Este", "5"]}})
    people = {(r.province_id, r.area_id, r.year): r.value for r in panels.census_population(cells).collect()}
    assert people == {(1, 1, 2010): 3000.0, (1, 1, 2011): 3100.0, (6, 6, 2010): 1000.0, (6, 6007, 2010): 400.0, (6, 6007, 2011): 410.0}
    assert {(r.area, r.field, r.value) for r in panels.census_profile(cells).collect()} == {("Norte", "Hogares", 10.0), ("Norte", "Mujeres", 52.5)}
