"""Layout recovery on the cell table ``(doc_id, sheet, row, col, text)``.

Every operator works on all documents at once.  Per-sheet facts (last row,
first blank row, anchor positions) are computed on one row per sheet row or
per sheet, never per cell, and joined back; a sheet is bounded by the
spreadsheet row limit, so the few per-sheet windows stay small whatever the
number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHEET = ["doc_id", "sheet"]
CELL_COLUMNS = ["doc_id", "sheet", "row", "col", "text"]


def has_content(text: Column | str = "text") -> Column:
    """A cell has content when its trimmed text is not empty."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNotNull() & (F.trim(t) != "")


def sheet_extent(cells: DataFrame) -> DataFrame:
    """Largest row number with a cell, per sheet (``max_row``)."""
    return cells.groupBy(*SHEET).agg(F.max("row").alias("max_row"))


def grid_slice(cells: DataFrame, skip: int = 0, first_col: int = 0,
               last_col: int | None = None, footer: int = 0) -> DataFrame:
    """Cut every sheet to its data area: drop ``skip`` leading rows, the last
    ``footer`` rows (counted from the sheet's last row with a cell) and
    columns outside [first_col, last_col]."""
    out = cells.where(F.col("row") >= skip).where(F.col("col") >= first_col)
    if last_col is not None:
        out = out.where(F.col("col") <= last_col)
    if footer:
        out = out.join(sheet_extent(cells), SHEET).where(
            F.col("row") <= F.col("max_row") - footer).drop("max_row")
    return out.select(*CELL_COLUMNS)


def sheet_rows(cells: DataFrame, content_only: bool = False) -> DataFrame:
    """One row per (doc, sheet, row) that has a cell (or a content cell)."""
    src = cells.where(has_content()) if content_only else cells
    return src.select(*SHEET, "row").distinct()


def row_maps(cells: DataFrame) -> DataFrame:
    """One row per sheet row, (doc, sheet, row, cells), with its texts by column.

    The rows of a sheet are in one task, so per-sheet windows over the result
    and lookups in ``cells`` need no further shuffle and no second read.
    """
    texts = F.map_from_entries(F.collect_list(F.struct("col", "text")))
    return cells.repartition(*SHEET).groupBy(*SHEET, "row").agg(texts.alias("cells"))


def first_missing_row(rows: DataFrame, start: int) -> DataFrame:
    """Per sheet, the smallest row number at or above ``start`` absent from
    ``rows`` (``first_gap``); it is one past the last row when none is absent."""
    r = rows.where(F.col("row") >= start)
    w = Window.partitionBy(*SHEET).orderBy("row")
    prev = F.lag("row").over(w)
    gaps = r.withColumn("__prev", F.coalesce(prev, F.lit(start - 1)))
    gap_start = F.when(F.col("row") - F.col("__prev") > 1, F.col("__prev") + 1)
    return gaps.groupBy(*SHEET).agg(
        F.coalesce(F.min(gap_start), F.max("row") + 1).alias("first_gap"))


def cut_at_blank(cells: DataFrame, start: int = 2) -> DataFrame:
    """Keep each sheet's rows before its first blank row at or above ``start``.

    A row is blank when it has no cell or only cells with empty trimmed text;
    rows below ``start`` (title and header) never end the table.
    """
    content = sheet_rows(cells, content_only=True)
    gap = first_missing_row(content, start)
    out = cells.join(gap, SHEET, "left")
    return out.where(F.col("first_gap").isNull() | (F.col("row") < F.col("first_gap"))) \
        .select(*CELL_COLUMNS)


def promote_header(cells: DataFrame, header_row: int = 1) -> DataFrame:
    """Label body cells (below the header row) with their column's header text."""
    header = cells.where(F.col("row") == header_row) \
        .select(*SHEET, "col", F.col("text").alias("header"))
    body = cells.where(F.col("row") > header_row)
    return body.join(header, [*SHEET, "col"], "left") \
        .select(*SHEET, "row", "col", "header", "text")


def transpose_grid(cells: DataFrame) -> DataFrame:
    """Swap rows and columns: the cell at (r, c) moves to (c, r)."""
    return cells.select(*SHEET, F.col("col").alias("row"), F.col("row").alias("col"), "text")


def drop_empty(cells: DataFrame) -> DataFrame:
    """Drop the cells of columns without any content, then of rows without any.

    Row and column numbers are kept as they are.
    """
    content = cells.where(has_content())
    cols = content.select(*SHEET, "col").distinct()
    rows = content.select(*SHEET, "row").distinct()
    return (cells.join(cols, [*SHEET, "col"], "left_semi")
            .join(rows, [*SHEET, "row"], "left_semi").select(*CELL_COLUMNS))


def stride_blocks(cells: DataFrame, first: int = 49, size: int = 48) -> DataFrame:
    """Number fixed-size row blocks: rows 0..first-1 are block 0, then blocks
    of ``size`` rows; a block whose last row lies past the sheet's last row
    with a cell is dropped."""
    r = F.col("row")
    block = F.when(r < first, F.lit(0)).otherwise(F.floor((r - first) / size).cast("int") + 1)
    start = F.when(F.col("block") == 0, F.lit(0)) \
        .otherwise(F.lit(first) + (F.col("block") - 1) * size)
    end = F.when(F.col("block") == 0, F.lit(first - 1)) \
        .otherwise(F.lit(first - 1) + F.col("block") * size)
    out = cells.withColumn("block", block).join(sheet_extent(cells), SHEET)
    return (out.where(end <= F.col("max_row"))
            .select(*SHEET, "row", "col", "block", (r - start).cast("int").alias("row_in_block"),
                    "text"))


def anchor_positions(cells: DataFrame, anchors: DataFrame, label_col: str = "label") -> DataFrame:
    """First cell (smallest row, then col) per sheet whose trimmed text equals
    each anchor label; ``anchors`` is a small table of labels and tags."""
    hits = cells.join(F.broadcast(anchors), F.trim(cells["text"]) == anchors[label_col])
    tags = [c for c in anchors.columns if c != label_col]
    first = hits.groupBy(*SHEET, *tags).agg(F.min(F.struct("row", "col")).alias("p"))
    return first.select(*SHEET, *tags, F.col("p.row").alias("anchor_row"),
                        F.col("p.col").alias("anchor_col"))


def anchor_blocks(cells: DataFrame, anchors: DataFrame, offset: int = 1,
                  length: int = 34, label_col: str = "label") -> DataFrame:
    """Cells of the fixed-length row block following each anchor: rows
    anchor+offset to anchor+offset+length-1, with ``block_row`` relative to
    the anchor row.  An anchor found twice uses its first cell only."""
    pos = anchor_positions(cells, anchors, label_col)
    tags = [c for c in anchors.columns if c != label_col]
    c, p = cells.alias("c"), pos.alias("p")
    cond = ((F.col("c.doc_id") == F.col("p.doc_id")) & (F.col("c.sheet") == F.col("p.sheet"))
            & (F.col("c.row") >= F.col("p.anchor_row") + offset)
            & (F.col("c.row") <= F.col("p.anchor_row") + offset + length - 1))
    return c.join(p, cond).select(
        F.col("c.doc_id").alias("doc_id"), F.col("c.sheet").alias("sheet"),
        *[F.col("p." + t).alias(t) for t in tags], F.col("c.row").alias("row"),
        F.col("c.col").alias("col"), (F.col("c.row") - F.col("p.anchor_row")).alias("block_row"),
        F.col("c.text").alias("text"))


def segment_rows(rows: DataFrame, is_start: Column, keys: Sequence[str] = SHEET) -> DataFrame:
    """Split each sheet's rows (one per row number) into segments that begin
    at a start row or after a missing row number; adds ``segment``,
    ``segment_start`` (its first row) and ``starts_with_anchor``."""
    w = Window.partitionBy(*keys).orderBy("row")
    gap = (F.col("row") - F.lag("row").over(w)) > 1
    flagged = rows.withColumn("__start", is_start).withColumn(
        "__new", F.when(F.col("__start") | F.coalesce(gap, F.lit(True)), 1).otherwise(0))
    seg = flagged.withColumn("segment", F.sum("__new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sw = Window.partitionBy(*keys, "segment")
    # A start row always opens a new segment, so a segment holds at most one
    # start row, and it is the segment's first row.
    return seg.withColumns({
        "segment_start": F.min("row").over(sw),
        "starts_with_anchor": F.max(F.col("__start").cast("int")).over(sw) == 1,
    }).drop("__start", "__new")


def assign_calendar(rows: DataFrame, keys: Sequence[str], order_col: str, start: str,
                    out_col: str = "period") -> DataFrame:
    """Ignore printed dates: the nth row of each block (by ``order_col``) is
    ``start`` plus n-1 months."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    n = F.row_number().over(w)
    return rows.withColumn(out_col, F.add_months(F.lit(start).cast("date"), n - 1))


def wide_to_long(cells: DataFrame, header_row: int, first_row: int, label_col: int = 0,
                 first_value_col: int = 1) -> DataFrame:
    """Unpivot a wide grid: every value cell at or below ``first_row`` and at
    or right of ``first_value_col`` becomes a row with its row label (the
    ``label_col`` text of its row) and its column header (the header-row text
    of its column).  Positions are kept for calendars by position."""
    header = cells.where((F.col("row") == header_row) & (F.col("col") >= first_value_col)) \
        .select(*SHEET, "col", F.col("text").alias("header"))
    labels = cells.where((F.col("row") >= first_row) & (F.col("col") == label_col)) \
        .select(*SHEET, "row", F.col("text").alias("label"))
    values = cells.where((F.col("row") >= first_row) & (F.col("col") >= first_value_col))
    return (values.join(labels, [*SHEET, "row"], "left").join(header, [*SHEET, "col"], "left")
            .select(*SHEET, "row", "col", "label", "header", "text"))
