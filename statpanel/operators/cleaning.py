"""Cleaning operators: strict conforming, sentinel replacement, clamping,
rescaling and hand-kept value patches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.operators.ranges import numbered


def conform(df: DataFrame, spec: Mapping[str, tuple[str, str]], strict: bool = False) -> DataFrame:
    """Select, rename and cast in one projection: ``spec`` maps output name to
    (input column, type).  ``strict`` casts fail on bad values; otherwise
    they give null."""
    cols = [(F.col(src).cast(t) if strict else F.col(src).try_cast(t)).alias(name)
            for name, (src, t) in spec.items()]
    return df.select(*cols)


def replace_sentinels(c: Column | str, to_null: Sequence[str] = ("///", "s", ""),
                      to_zero: Sequence[str] = ("...", "-")) -> Column:
    """Sentinel text to null or to '0' (trimmed comparison)."""
    x = F.col(c) if isinstance(c, str) else c
    t = F.trim(x)
    return F.when(t.isin(list(to_null)), F.lit(None).cast("string")) \
        .when(t.isin(list(to_zero)), F.lit("0")).otherwise(x)


def clamp_negative(c: Column | str) -> Column:
    """Negative (suppressed) values become 0; null stays null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x < 0, F.lit(0)).otherwise(x)


def patch_values(df: DataFrame, patches: DataFrame, keys: Sequence[str], order_col: str,
                 value_col: str, modes: Sequence[str] = ("old_value", "position", "nth_missing")) -> DataFrame:
    """Apply hand-kept corrections to a value column.

    ``patches`` has the series ``keys`` plus ``mode`` ('old_value',
    'position' or 'nth_missing'), ``match`` (the old value, the 1-based
    position in ``order_col`` order, or n for the nth null value) and
    ``new_value``; of several patches for one match the largest value counts.  Adds ``patched`` (true where a correction applied).  Only
    corrections of the given ``modes`` count; old values alone need no order.  The
    patch table has no fixed size, so the join strategy is left to AQE.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    missing = F.when(F.col(value_col).isNull(), 1).otherwise(0)
    ranked = df if set(modes) == {"old_value"} else df.withColumns({
        "__pos": F.row_number().over(w).cast("double"),
        "__nth": F.when(F.col(value_col).isNull(),
                        F.sum(missing).over(w.rowsBetween(Window.unboundedPreceding, 0))
                        .cast("double")),
    })
    p = patches.select(*keys, "mode", F.col("match").cast("double").alias("match"),
                       F.col("new_value").cast("double").alias("new_value"))
    out = ranked
    matched = {"old_value": F.col(value_col).cast("double"), "position": F.col("__pos"), "nth_missing": F.col("__nth")}
    for mode, col in ((mode, matched[mode]) for mode in modes):
        once = p.where(F.col("mode") == mode).groupBy(*keys, "match").agg(F.max("new_value").alias("new_value"))
        sub = once.select(
            *[F.col(k).alias("__k_" + k) for k in keys], F.col("match").alias("__m_" + mode),
            F.col("new_value").alias("__v_" + mode))
        cond = col == F.col("__m_" + mode)
        for k in keys:
            cond = cond & (F.col(k) == F.col("__k_" + k))
        out = out.join(sub, cond, "left").drop(*["__k_" + k for k in keys])
    new = F.coalesce(*[F.col(f"__v_{mode}") for mode in ("position", "nth_missing", "old_value") if mode in modes])
    return out.withColumns({value_col: F.coalesce(new, F.col(value_col)),
                            "patched": new.isNotNull()}) \
        .drop("__pos", "__nth", *[f"__{x}_{m}" for x in ("m", "v") for m in modes])


def status_gate(df: DataFrame, status_col: str, mode: str = "final", cells_col: str = "cells",
                n_cells: int = 8, final_word: str = "finalizado") -> DataFrame:
    """Keep finalised survey rows and drop the status column.

    ``final``: trimmed status equals the final word in any case; ``non_blank``:
    any non-empty status passes; ``complete``: the row has all ``n_cells``
    cells.
    """
    s = F.col(status_col)
    if mode == "final":
        keep = F.lower(F.trim(s)) == final_word
    elif mode == "non_blank":
        keep = s.isNotNull() & (F.trim(s) != "")
    elif mode == "complete":
        keep = F.size(cells_col) >= n_cells
    else:
        raise ValueError(f"unknown status gate: {mode}")
    return df.where(keep).drop(status_col)


def ordered_rows(df: DataFrame, by: Sequence[Column | str], limit: int | None = None,
                 ordinal_col: str = "ordinal") -> DataFrame:
    """Sort by several keys, optionally keep the first ``limit`` rows, and number
    them from 1.  With a limit Spark keeps only the top rows per task before the
    final sort; without one the rows are numbered range by range."""
    order = [(F.col(c) if isinstance(c, str) else c) for c in by]
    if limit is None:
        return numbered(df, order, ordinal_col)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return df.orderBy(*order).limit(limit).withColumn(ordinal_col, F.row_number().over(w).cast("int"))
