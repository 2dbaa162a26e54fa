"""Consumer price workbooks to the regional price panel.

A price workbook stacks one block per area: an anchor row whose first cell
names the area ('Total nacional', 'Región GBA', ...) and whose other cells
hold the months (spreadsheet serial numbers or Spanish month labels),
followed by one row per hierarchy item (category or subdivision name in the
first column) up to a blank row or the next anchor.  Cells hold Spanish-style
numbers or '///' for values not published.  One sheet carries index levels,
another monthly rates.  The job recovers the long panel for every workbook at
once: blocks by anchor, months by the anchor row, items by their hierarchy
name, values parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.parsing import excel_serial_date, parse_month_es, parse_number_es
from statpanel.functions.text import name_key, trim_all
from statpanel.operators import grid

# Block anchor labels of the price workbooks and the area each block belongs to.
CPI_BLOCK_ANCHORS = {"Total nacional": 1, "Región GBA": 2, "Región Pampeana": 3,
                     "Región Noreste": 4, "Región Noroeste": 5, "Región Cuyo": 6,
                     "Región Patagonia": 7}
# Sheet index -> what its cells measure.
CPI_SHEET_MEASURES = {0: "level", 1: "monthly_rate"}
GRID_PANEL_COLUMNS = ["doc_id", "measure", "area_id", "period", "category_id", "division_id",
                      "subdivision_id", "value"]


def cpi_panel_from_grid(cells: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Recover (doc, measure, area, month, hierarchy codes, value) from price
    workbook cells.  Item rows whose label matches no hierarchy name are
    dropped; a '///' cell gives a null value and an absent cell no row."""
    spark = cells.sparkSession
    anchors = spark.createDataFrame(list(CPI_BLOCK_ANCHORS.items()), "label string, area_id long")
    measures = spark.createDataFrame(list(CPI_SHEET_MEASURES.items()), "sheet int, measure string")
    rows = cells.groupBy(*grid.SHEET, "row").agg(
        F.max(F.when(F.col("col") == 0, trim_all("text"))).alias("label0"))
    rows = rows.join(F.broadcast(anchors), rows["label0"] == anchors["label"], "left").drop("label")
    seg = grid.segment_rows(rows, F.col("area_id").isNotNull())
    seg = seg.withColumn("block_area", F.max("area_id").over(Window.partitionBy(*grid.SHEET, "segment")))
    items = seg.where(F.col("starts_with_anchor") & (F.col("row") != F.col("segment_start"))) \
        .select(*grid.SHEET, "row", F.col("segment_start").alias("anchor_row"),
                F.col("block_area").alias("area_id"), name_key("label0").alias("item_key"))
    heads = hierarchy.select(name_key("name").alias("item_key"), "category_id", "division_id",
                             "subdivision_id")
    items = items.join(F.broadcast(heads), "item_key")
    anchor_rows = seg.where(F.col("area_id").isNotNull()).select(*grid.SHEET, "row")
    header = cells.where(F.col("col") >= 1).join(anchor_rows, [*grid.SHEET, "row"], "left_semi")
    months = header.select(*grid.SHEET, F.col("row").alias("anchor_row"), "col",
                           F.coalesce(excel_serial_date("text"), parse_month_es("text")).alias("period")) \
        .where(F.col("period").isNotNull())
    slots = items.join(months, [*grid.SHEET, "anchor_row"])
    values = cells.where(F.col("col") >= 1).select(*grid.SHEET, "row", "col", "text")
    j = slots.join(values, [*grid.SHEET, "row", "col"])
    t = F.trim(F.col("text"))
    value = F.when(t == "///", F.lit(None).cast("double")).otherwise(parse_number_es(t))
    return j.join(F.broadcast(measures), "sheet").select(
        "doc_id", "measure", "area_id", "period", "category_id", "division_id", "subdivision_id",
        value.alias("value"))
