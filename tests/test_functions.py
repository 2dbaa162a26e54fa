"""Column functions on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statpanel.functions import (cut_decimals, excel_serial_date, extract_es_numbers,
                                 first_integer, format_amount_es, implied_decimals, month_label_es,
                                 name_key, parse_day_first, parse_month_es, parse_number_es,
                                 parse_percent_es, parse_rate_es, trend_label, trend_word)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def approx(values):
    return [None if v is None else pytest.approx(v) for v in values]


def test_parse_number_es(spark):
    got = one_col(spark, ["$1.234,56", "73,97", "12.345", "-3,5", "$ 10", " 7 ", "///", "s", "-",
                          "1.23", "12.34,5", "1,234.5", None, "abc", "NaN", "1d"], parse_number_es)
    assert got == [1234.56, 73.97, 12345.0, -3.5, 10.0, 7.0, None, None, None, None, None, None,
                   None, None, None, None]


def test_parse_percent_and_rates(spark):
    assert one_col(spark, ["12,5%", "-3,4 %", "45%", "12,5", "///", ""], parse_percent_es) == \
        approx([0.125, -0.034, 0.45, None, None, None])
    assert one_col(spark, ["45,3%", "45,3", " 9,9% ", "///", "x"], parse_rate_es) == \
        approx([0.453, 0.453, 0.099, None, None])


def test_implied_decimals(spark):
    # The legacy reading is right only for one decimal: "1,25%" reads as 0.125.
    assert one_col(spark, ["12,5%", "-3,4%", "1,25%", "abc"], implied_decimals) == \
        approx([0.125, -0.034, 0.125, None])


def test_parse_day_first(spark):
    got = one_col(spark, ["1/10/2015", "25/03/2016", "31/2/2020", "2015-10-01", "01/10/15", None],
                  parse_day_first)
    assert got == [dt.date(2015, 10, 1), dt.date(2016, 3, 25), None, dt.date(2015, 10, 1), None, None]


def test_parse_month_es(spark):
    got = one_col(spark, ["sept-2022", "sep-22", "Jul-21*", "ENE-17", "Junio 2024", "Total del país",
                          "jun-2", "13-22", None], parse_month_es)
    assert got == [dt.date(2022, 9, 1), dt.date(2022, 9, 1), dt.date(2021, 7, 1), dt.date(2017, 1, 1),
                   dt.date(2024, 6, 1), None, None, None, None]


def test_excel_serial_date(spark):
    assert one_col(spark, ["42705", "42887", "Mes 2017", " 1 "], excel_serial_date) == \
        [dt.date(2016, 12, 1), dt.date(2017, 6, 1), None, dt.date(1899, 12, 31)]


def test_month_labels(spark):
    d = dt.date(2024, 6, 1)
    df = spark.createDataFrame([(d,)], "p date")
    row = df.select(*[month_label_es("p", s) for s in ("long", "short", "upper", "numeric")]).first()
    assert list(row) == ["Junio del 2024", "Junio 2024", "JUNIO 2024", "6-2024"]


def test_cut_decimals(spark):
    df = spark.createDataFrame([(-1.25,), (19.99999999999,), (1.2345,), (None,), (-0.04,)], "x double")
    rows = df.select(cut_decimals("x", 1, "trunc"), cut_decimals("x", 1, "floor"),
                     cut_decimals("x", 3, "trunc")).collect()
    assert [tuple(r) for r in rows] == [(-1.2, -1.3, -1.25), (20.0, 20.0, 20.0), (1.2, 1.2, 1.234),
                                        (None, None, None), (0.0, -0.1, -0.04)]


def test_cut_decimals_binary_noise(spark):
    # 120 over 100 as a change is 19.999999999999996 in binary; it must print as 20.0.
    df = spark.createDataFrame([(1.2,)], "x double")
    assert df.select(cut_decimals((F.col("x") / 1.0 - 1) * 100, 1, "floor")).first()[0] == 20.0


def test_trend_labels(spark):
    got = one_col(spark, [1.2345, -0.5, 0.0, None, 0.004, -0.004], trend_label, "double")
    assert got == ["▲ +1,23%", "▼ -0,50%", "= 0,00%", None, "▲ 0,00%", "▼ 0,00%"]
    assert one_col(spark, [1.0, -1.0, 0.0, None], trend_word, "double") == ["up", "down", "flat", None]


def test_format_amount(spark):
    got = one_col(spark, [1234567.891, -1234.5, 0.125, 0.375, 2.675, None], format_amount_es, "double")
    assert got == ["$ 1.234.567,89", "$ -1.234,50", "$ 0,12", "$ 0,38", "$ 2,67", None]


def test_name_key(spark):
    got = one_col(spark, ["San Ámbar  ", "  RÍO  Paraná--Medio", "Ñandú", "***", None], name_key)
    assert got == ["san_ambar", "rio_parana_medio", "nandu", "", None]


def test_extract_numbers_against_python(spark):
    import re

    # Statement-like texts made up for the test.
    texts = ["100 GASTOS 12.049.615,62 5.794.388,11 48,1", "sin numeros", "a1,5 2,25b 3.000,0 12345,6",
             "x 1.2345,6 y 99,9"]
    got = one_col(spark, texts, extract_es_numbers)
    pat = re.compile(r"(?<!\d)\d{1,3}(?:\.\d{3})*,\d+(?!\d)")
    want = [[float(m.replace(".", "").replace(",", ".")) for m in pat.findall(t)] for t in texts]
    assert got == want
    assert one_col(spark, ["Ejercicio 2023 x 5", "none", "007"], first_integer) == [2023, None, 7]
