"""Fuel sales and online bulletins on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from statpanel.plans.bulletins import online_cpi_pages
from statpanel.plans.fuel import fuel_sales_by_province


def test_fuel_sales_by_province(spark, scratch_dir):
    spark.createDataFrame([(6, "San Ámbar", 2, "a"), (6, "San Ámbar", 3, "b")],
                          "province_id int, province_name string, region_id int, region_name string") \
        .write.parquet(os.path.join(scratch_dir, "geo.parquet"))
    rows = [(2024, 1, "c", "x", "Gasoil", p, "m3", q) for p, q in
            (("San Ámbar", 5.0), ("San Ambar", 2.0), ("San Ambar", -1.0), ("S/D", 9.0), ("Zona franca", 4.0), (None, 3.0))]
    spark.createDataFrame(rows, "year int, month int, company string, channel string, product string, "
                          "province string, unit string, quantity double") \
        .write.parquet(os.path.join(scratch_dir, "fuel_rows.parquet"))
    got = {tuple(r) for r in fuel_sales_by_province(spark, scratch_dir).collect()}
    day = dt.date(2024, 1, 1)
    assert got == {(day, 6, "San Ámbar", "Gasoil", "m3", 6.0), (day, None, "Zona franca", "Gasoil", "m3", 4.0)}


def _page(*months):
    article = "<article><h1>Precios: {}</h1><h2>{}%</h2><p>Con 80,5% de la canasta, {}% y {}%.</p></article>"
    return "<html>" + "".join(article.format(*m) for m in months) + "</html>"


def test_online_bulletins(spark, scratch_dir):
    at = lambda d: dt.datetime(2024, 3, d)
    rows = [(1, "http://a", at(1), _page(("Enero 2024", "1,0", "10,0", "1,0"))),
            (2, "http://a", at(2), _page(("Enero 2024", "1,5", "10,5", "1,5"))),
            (3, "http://b", at(3), _page(("Febrero 2024", "2,0", "20,0", "3,0"), ("Enero 2024", "1,0", "18,0", "1,0")))]
    schema = "page_id long, url string, fetched_at timestamp, html string"
    path = os.path.join(scratch_dir, "bulletin_pages.parquet")
    spark.createDataFrame(rows, schema).write.parquet(path)
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    want = {("http://a", january, 1.5, 10.5, 1.5, 2), ("http://b", february, 2.0, 20.0, 3.0, 3),
            ("http://b", january, 1.0, 18.0, 1.0, 3)}
    assert {tuple(r) for r in online_cpi_pages(spark, scratch_dir).collect()} == want
    later = [(4, "http://a", at(9), _page(("Febrero 2024", "2,5", "11,0", "4,0"), ("Enero 2024", "9,9", "9,9", "9,9")))]
    spark.createDataFrame(later, schema).write.mode("append").parquet(path)
    assert {tuple(r) for r in online_cpi_pages(spark, scratch_dir).collect()} == want | {
        ("http://a", february, 2.5, 11.0, 4.0, 4)}
