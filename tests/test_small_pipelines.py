"""Pipelines without an input table, on rows built by the test (all values
made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from statpanel.operators.series import per_capita
from statpanel.plans.fuel import fuel_sales
from statpanel.sources.tables import read_csv_extracts

D = dt.date


def test_jobs_per_thousand(spark):
    values = spark.createDataFrame([(18, D(2022, 1, 1), 80.0), (18, D(2022, 2, 1), 81.0),
                                    (22, D(2022, 1, 1), 5.0)],
                                   "province_id int, period date, jobs_thousands double")
    population = spark.createDataFrame([(18, 2022, 1_000_000), (22, 2022, 0)],
                                       "province_id int, year int, population long")
    out = {r.province_id: r.per_thousand for r in
           per_capita(values, population, ["province_id"], "jobs_thousands").collect()}
    assert out == {18: pytest.approx(80.0), 22: None}


def test_fuel_sales(spark):
    geo = spark.createDataFrame([(18, "Esteros del Sol", 4), (70, "San Ámbar", 6)],
                                "province_id int, province_name string, region_id int")
    rows = spark.createDataFrame(
        [(2024, 1, "Nafta", "ESTEROS DEL SOL", 10.0), (2024, 1, "Nafta", "Esteros del Sol ", 5.0),
         (2024, 1, "Nafta", "S/D", 99.0), (2024, 1, "Nafta", "no aplica", 99.0),
         (2024, 1, "Nafta", "Provincia", None), (2024, 2, "Gasoil", "San Ambar", 3.0),
         (2024, 2, "Gasoil", "Isla Nueva", 1.0)],
        "year int, month int, product string, province string, quantity double")
    got = {(r.period, r.province_id, r.product): r.quantity for r in fuel_sales(rows, geo)
           .groupBy("period", "province_id", "product").sum("quantity")
           .withColumnRenamed("sum(quantity)", "quantity").collect()}
    assert got == {(D(2024, 1, 1), 18, "Nafta"): 15.0, (D(2024, 2, 1), 70, "Gasoil"): 3.0,
                   (D(2024, 2, 1), None, "Gasoil"): 1.0}


def test_csv_extracts(spark, scratch_dir):
    # Two monthly extract files made up for the test: ';' separator, NA for
    # missing cells and a trailing separator on every line.
    folder = os.path.join(scratch_dir, "extracts")
    os.makedirs(folder)
    with open(os.path.join(folder, "puestos_202401.csv"), "w") as f:
        f.write("periodo;departamento;puestos;\n2024-01-01;2007;15;\n2024-01-01;2014;NA;\n")
    with open(os.path.join(folder, "puestos_202402.csv"), "w") as f:
        f.write("periodo;departamento;puestos;\n2024-02-01;2007;16;\n")
    schema = T.StructType([T.StructField("period", T.DateType()),
                           T.StructField("department_id", T.LongType()),
                           T.StructField("jobs", T.LongType()),
                           T.StructField("source_file", T.StringType())])
    df = read_csv_extracts(spark, folder, schema, sep=";")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(D(2024, 1, 1), 2007, 15, "puestos_202401.csv"),
                   (D(2024, 1, 1), 2014, None, "puestos_202401.csv"),
                   (D(2024, 2, 1), 2007, 16, "puestos_202402.csv")]
