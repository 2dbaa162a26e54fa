"""The living-conditions survey: exported sheets to typed values, following the
list of columns that is declared for each sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.parsing import parse_rate_es
from statpanel.functions.text import trim_all
from statpanel.sinks import write_table
from statpanel.sources.tables import read_table

VALUE_TYPES = {"text": "text_value", "percent": "number_value", "money": "number_value", "integer": "number_value",
               "date": "date_value"}


def typed(cell: Column, kind: str) -> Column:
    """A cell read as text, percent (as a fraction), money, integer or date; null
    when it is missing, empty, '///' or unreadable."""
    t = trim_all(cell)
    if kind == "text":
        return F.when(~t.isin("", "///"), t)
    if kind == "percent":
        return parse_rate_es(t)
    if kind == "money":
        amount = F.regexp_replace(t, r"[$\s ,]", "")
        return F.when(amount.rlike(r"^-?\d+(\.\d+)?$"), amount.try_cast("double"))
    if kind == "integer":
        return F.when(t.rlike(r"^\d+$"), t.try_cast("double"))
    return F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy"))


def finalised_rows(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Data rows whose status cell says FINALIZADO, with ``declared``: the other
    columns of their sheet."""
    listed = columns.groupBy("sheet").agg(
        F.max(F.when(F.col("kind") == "status", F.col("position"))).alias("status_at"),
        F.collect_set(F.when(F.col("kind") != "status", F.struct("position", "name", "kind"))).alias("declared"))
    status = F.upper(trim_all(F.get("cells", F.col("status_at"))))
    return rows.where(F.col("row_no") > 0).join(F.broadcast(listed), "sheet").where(status == "FINALIZADO")


def living_survey_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per finalised survey row and declared column with its typed value;
    every sheet is also written as a table of its own with the declared columns."""
    columns = read_table(spark, base_dir, "living_columns")
    kept = finalised_rows(read_table(spark, base_dir, "living_rows"), columns)
    sheets: dict[str, list] = {}
    # The column list is a fixed declaration, not data.
    for c in columns.where(F.col("kind") != "status").distinct().orderBy("sheet", "position").toLocalIterator():
        sheets.setdefault(c.sheet, []).append(c)
    for sheet, declared in sheets.items():
        values = [typed(F.get("cells", F.lit(c.position)), c.kind).alias(c.name) for c in declared]
        write_table(kept.where(F.col("sheet") == sheet).select("doc_id", "row_no", *values), spark, f"living_{sheet}")
    cells = kept.select("doc_id", "row_no", "cells", F.explode("declared").alias("c")) \
        .select("doc_id", "row_no", "c.*", F.get("cells", F.col("c.position")).alias("cell"))

    def value(column: str) -> Column:
        kinds = [k for k, v in VALUE_TYPES.items() if v == column]
        return F.coalesce(*[F.when(F.col("kind") == k, typed(F.col("cell"), k)) for k in kinds]).alias(column)

    return cells.select("doc_id", "row_no", "position", "name", "kind", value("text_value"), value("number_value"),
                        value("date_value"))
