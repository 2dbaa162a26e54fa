"""Exported survey sheets and the indicator board: ragged rows to typed
tables, status gates and the locale parsers they rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.formatting import cut_decimals
from statpanel.functions.parsing import (implied_decimals as implied, parse_day_first,
                                         parse_month_es, parse_percent_es, parse_rate_es)
from statpanel.operators.cleaning import status_gate
from statpanel.session import input_state_dir
from statpanel.sinks import reload_if_changed
from statpanel.sources.ragged import explode_cells, name_cells
from statpanel.sources.tables import read_table

SURVEY_PREFIX = "encuesta-"
BOARD_PREFIX = "tablero-"
# Column names of the labour survey sheets, in sheet order.
SURVEY_FIELDS = ["area", "year", "quarter", "load_date", "status", "activity", "employment",
                 "unemployment"]
FINALISED = "finalizado"


def _survey_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = read_table(spark, base_dir, "survey_rows")
    return rows.where(F.col("doc_id").startswith(SURVEY_PREFIX) & (F.col("row_no") >= 2))


def ragged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey sheet rows after the two header rows with the eight named
    columns, short rows padded with nulls."""
    return name_cells(_survey_rows(spark, base_dir), SURVEY_FIELDS)


def status_is_final(status) -> F.Column:
    return F.lower(F.trim(status)) == FINALISED


def survey_status_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows passing each of the three status gates, per survey sheet: status
    'FINALIZADO' (any case), non-blank status, and all eight cells present."""
    rows = _survey_rows(spark, base_dir)
    status = F.get(F.col("cells"), 4)
    return rows.groupBy("doc_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(status_is_final(status), 1)).cast("bigint").alias("finalised"),
        F.count(F.when(status.isNotNull() & (F.trim(status) != ""), 1)).cast("bigint")
        .alias("non_blank"),
        F.count(F.when(F.size("cells") >= 8, 1)).cast("bigint").alias("complete"))


def _digits(c) -> F.Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^\d+$"), t.try_cast("int"))


def survey_table(rows: DataFrame) -> DataFrame:
    named = name_cells(rows, SURVEY_FIELDS)
    t = F.trim(F.col("load_date"))
    day = F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy"))
    return status_gate(named, "status", "final").select(
        "doc_id", "row_no", F.trim("area").alias("area"), _digits(F.col("year")).alias("year"),
        _digits(F.col("quarter")).alias("quarter"), day.alias("load_date"),
        parse_rate_es("activity").alias("activity_rate"),
        parse_rate_es("employment").alias("employment_rate"),
        parse_rate_es("unemployment").alias("unemployment_rate"))


def survey_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed labour-survey table of finalised rates per area and quarter.

    The stored table is reloaded only when the kept rows changed, in number or
    in content.
    """
    return reload_if_changed(survey_table(_survey_rows(spark, base_dir)), input_state_dir(spark, "survey_rates", base_dir))


def parse_percent_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every survey cell written as a local-style percent, as a fraction."""
    cells = explode_cells(read_table(spark, base_dir, "survey_rows"))
    return cells.select("doc_id", "row_no", "pos", parse_percent_es("text").alias("fraction"))


def implied_decimals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator-board percents read the legacy way (commas and percent signs
    removed, divided by a thousand)."""
    rows = read_table(spark, base_dir, "survey_rows").where(
        F.col("doc_id").startswith(BOARD_PREFIX) & (F.col("row_no") >= 1))
    cells = explode_cells(rows).where(F.col("pos") >= 2)
    return cells.select("doc_id", "row_no", "pos", implied("text", 1000.0).alias("value"))


def parse_day_first_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey load dates written day first (padded or not) or as ISO dates."""
    rows = _survey_rows(spark, base_dir).where(F.size("cells") >= 4)
    text = F.get(F.col("cells"), 3)
    return rows.select("doc_id", "row_no", text.alias("text"), parse_day_first(text).alias("day"))


def indicator_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ragged indicator-board rows to (doc, indicator, month, value) with
    values as fractions cut toward zero to three decimals."""
    rows = read_table(spark, base_dir, "survey_rows").where(F.col("doc_id").startswith(BOARD_PREFIX))
    months = explode_cells(rows.where(F.col("row_no") == 0)).where(F.col("pos") >= 2) \
        .select("doc_id", "pos", parse_month_es("text").alias("period"))
    indicators = rows.where(F.col("row_no") >= 1).select(
        "doc_id", "row_no", F.get(F.col("cells"), 0).alias("indicator"), "cells")
    j = indicators.join(months, "doc_id")
    raw = F.get(F.col("cells"), F.col("pos") - 1)
    value = cut_decimals(parse_rate_es(raw, require_percent=True), 3, "trunc")
    return j.select("doc_id", "indicator", "period", value.alias("value"))


def zip_rows(rows: DataFrame, how: str = "pad") -> DataFrame:
    """Zip each document's rows column-wise by cell position.

    Every row of a document is one column; position i gives the array of the
    rows' i-th cells in row order.  ``pad`` runs to the longest row (short
    rows give nulls), ``cut`` stops at the shortest.
    """
    sizes = rows.groupBy("doc_id").agg(F.max(F.size("cells")).alias("longest"),
                                      F.min(F.size("cells")).alias("shortest"))
    end = F.col("longest") if how == "pad" else F.col("shortest")
    spine = sizes.where(end >= 1).select("doc_id", F.explode(F.sequence(F.lit(1), end)).alias("position"))
    slots = spine.join(rows.select("doc_id", "row_no", "cells"), "doc_id")
    picked = slots.select("doc_id", "position", "row_no",
                          F.get(F.col("cells"), F.col("position") - 1).alias("text"))
    out = picked.groupBy("doc_id", "position").agg(
        F.sort_array(F.collect_list(F.struct("row_no", "text"))).alias("v"))
    return out.select("doc_id", F.lit(how).alias("mode"), F.col("position").cast("int"),
                      F.transform("v", lambda x: x["text"]).alias("values"))


def zip_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator-board rows zipped by cell position, padded to the longest row
    and cut to the shortest (both modes in one table)."""
    rows = read_table(spark, base_dir, "survey_rows").where(F.col("doc_id").startswith(BOARD_PREFIX))
    return zip_rows(rows, "pad").unionByName(zip_rows(rows, "cut"))
