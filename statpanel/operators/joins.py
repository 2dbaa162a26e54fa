"""Joins and set operations: null-safe key joins, label encoding, span
restriction, positional zips and stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.functions.text import name_key


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other.

    Key columns such as a missing sector code are real groups, so they must
    meet their stored counterpart.  Spark plans ``<=>`` keys as ordinary hash
    or sort-merge join keys.  The output keeps one copy of each key column.
    """
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, "__r_" + k)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r["__r_" + k])
        cond = c if cond is None else cond & c
    j = left.join(r, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return j
    if how in ("full", "outer", "full_outer", "fullouter"):
        merged = [F.coalesce(left[k], r["__r_" + k]).alias(k) for k in keys]
        rest = [c for c in j.columns if c not in keys and not c.startswith("__r_")]
        return j.select(*merged, *[F.col(c) for c in rest])
    if how in ("right", "right_outer"):
        merged = [r["__r_" + k].alias(k) for k in keys]
        rest = [c for c in j.columns if c not in keys and not c.startswith("__r_")]
        return j.select(*merged, *[F.col(c) for c in rest])
    return j.drop(*["__r_" + k for k in keys])


def encode_labels(df: DataFrame, label_col: str, dim: DataFrame, dim_label: str,
                  dim_code: str, code_col: str | None = None) -> DataFrame:
    """Attach the code of a free-text label by its comparison key
    (lower case, no accents, snake case); unmatched labels keep a null code.

    ``dim`` is a small dimension (provinces, regions), deduplicated on
    (key, code) before the join.
    """
    keys = dim.select(name_key(F.col(dim_label)).alias("__key"),
                      F.col(dim_code).alias(code_col or dim_code)).distinct()
    return df.withColumn("__key", name_key(F.col(label_col))) \
        .join(keys, "__key", "left").drop("__key")


def restrict_to_span(df: DataFrame, date_col: str, other: DataFrame,
                     other_date: str) -> DataFrame:
    """Rows of ``df`` whose date lies within ``other``'s min and max date.

    The bounds are scalar subqueries, so the filter runs next to the scan and
    nothing passes through the driver; an empty ``other`` keeps no rows.
    """
    lo = other.agg(F.min(other_date)).scalar()
    hi = other.agg(F.max(other_date)).scalar()
    return df.where(F.col(date_col).between(lo, hi))


def zip_by_position(frames: Sequence[DataFrame], keys: Sequence[str], position: str,
                    how: str = "full") -> DataFrame:
    """Column-wise concatenation of frames that share a row position.

    ``how='full'`` pads to the longest frame (``concat``), ``'inner'`` cuts
    to the shortest (``zip``).  Positions are explicit columns captured when
    the rows were decoded, never inferred from read order.
    """
    out = frames[0]
    for f in frames[1:]:
        out = join_on_keys(out, f, [*keys, position], how=how)
    return out


def stack_tables(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all by column name; a column a frame lacks is null on its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def month_spine(bounds: DataFrame, start: Column | str, end: Column | str,
                out_col: str = "period") -> DataFrame:
    """One row per calendar month between ``start`` and ``end`` of every row
    of ``bounds``, other columns repeated (a generator, not a join)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return bounds.withColumn(out_col, F.explode(F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))))
