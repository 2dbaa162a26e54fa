"""Odd but possible inputs, each with a hand-written expected row."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from statpanel.operators.cleaning import patch_values
from statpanel.plans.budget import statement_records
from statpanel.plans.cpi import deflators_from_panel
from statpanel.sinks import append_new_keys
from statpanel.parts import part_folders
from statpanel.streaming.ingest import ingest_quotes


def test_statement_month_and_carriage_return(spark):
    text = "\n".join(["x"] * 5 + ["12 Jurisdicción", "Ministerio Mayor de Obras - junio", "100 Personal 2.000,00 1.500,50 75,0\r"])
    row = statement_records(spark.createDataFrame([("d", text)], "doc_id string, text string")).first()
    assert (row.month, row.personnel) == (6, 1500.5)


def test_sales_of_a_region_without_prices_that_month(spark):
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame([(3, day)], "region_id int, period date")
    cpi = spark.createDataFrame([(day, 2, 2, 38, 150.0)],
                                "period date, area_id long, region_id int, subdivision_id int, value double")
    found = deflators_from_panel(cpi, sales)
    rows = {r.measure: r.deflator for r in found.where("deflator is not null").collect()}
    assert list(rows.values()) == [150.0]


def test_equal_patches_do_not_repeat_rows(spark):
    rows = spark.createDataFrame([("s", 1, 5.0), ("s", 2, 6.0)], "k string, t int, v double")
    patches = spark.createDataFrame([("s", "old_value", 5.0, 7.0)] * 2, "k string, mode string, match double, new_value double")
    assert sorted(r.v for r in patch_values(rows, patches, ["k"], "t", "v").collect()) == [6.0, 7.0]


def test_a_damaged_table_is_not_taken_for_an_empty_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    rows = spark.createDataFrame([(1,)], "k int")
    append_new_keys(rows, path, ["k"])
    append_new_keys(rows, path, ["k"])
    assert spark.read.parquet(path).count() == 1
    _damage(path)
    with pytest.raises(Exception, match="not a Parquet file|CANNOT_READ_FILE_FOOTER"):
        append_new_keys(rows, path, ["k"])


def _damage(folder):
    for file in glob.glob(os.path.join(folder, "part-*")):
        with open(file, "wb") as out:
            out.write(b"not a table")  # deliberately corrupted for the test
        crc = os.path.join(folder, f".{os.path.basename(file)}.crc")
        if os.path.exists(crc):
            os.unlink(crc)


def test_a_damaged_year_stops_the_stream(spark, small_dir, scratch_dir):
    quotes = spark.read.parquet(os.path.join(small_dir, "fx_quotes.parquet"))
    quotes.repartition(2).write.parquet(os.path.join(scratch_dir, "fx_quotes.parquet"))
    root, checkpoint = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "c")
    ingest_quotes(spark, scratch_dir, root, checkpoint)
    for folder in glob.glob(os.path.join(root, "rows", "*", "part=*")):
        _damage(folder)
    quotes.limit(5).write.mode("append").parquet(os.path.join(scratch_dir, "fx_quotes.parquet"))
    before = part_folders(spark, root)
    with pytest.raises(Exception):
        ingest_quotes(spark, scratch_dir, root, checkpoint)
    assert part_folders(spark, root) == before
