"""Vehicle registry pages: HTML tables to registration panels by province and
by registry office, with the year-level reload policy.  Also the generic
page jobs: table cells and download links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.operators.cleaning import conform
from statpanel.operators.loads import latest_per_key, latest_sides, replace_partitions, side_rows
from statpanel.sinks import new_version, write_by_year, write_table
from statpanel.sources.tables import read_table

# Pages fetched before this instant form the stored panel of the yearly reload.
TARGET_FETCHED_BEFORE = "2024-01-01T00:00:00Z"
NATIONAL_MARK = "/inscripciones?"
OFFICE_MARK = "/seccionales?"
PANEL = ["vehicle_type", "province_id", "period", "quantity"]
# Columns of the office panel: the scraped column and type behind each.
OFFICE_PANEL = {"page_id": ("page_id", "bigint"), "row_index": ("row_index", "int"), "office": ("label", "string"),
                "province_id": ("prov", "int"), "vehicle_type": ("vehicle_type", "int"), "period": ("period", "date"),
                "quantity": ("quantity", "bigint")}
