"""Ragged sheet rows (``array<string>`` per row, trailing blanks missing)
and statement texts (lines split by newline)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_cells(rows: DataFrame, names: Sequence[str], cells_col: str = "cells",
               keep: Sequence[str] = ("doc_id", "row_no")) -> DataFrame:
    """Give positional cells fixed names; a missing trailing cell is null,
    an empty string stays empty, cells beyond the names are dropped."""
    return rows.select(*keep, *[F.get(F.col(cells_col), i).alias(n) for i, n in enumerate(names)])


def explode_cells(rows: DataFrame, cells_col: str = "cells",
                  keep: Sequence[str] = ("doc_id", "row_no")) -> DataFrame:
    """One row per cell with its 1-based position ``pos``."""
    return rows.select(*keep, F.posexplode(cells_col).alias("pos", "text")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def text_lines(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per line of each document, numbered from 1 (``line_no``)."""
    return docs.select(*keep, F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line")) \
        .withColumn("line_no", (F.col("line_no") + 1).cast("int"))
