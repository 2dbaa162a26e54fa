"""Operators that need one order over all rows, without one task that sees them all.

Rows are dealt to parts by ranges of the order, so a part's rows all lie
between those of its neighbours.  What a part has to know about the others
(how many rows come before, which row is the last one before it) is gathered as
one row per part; the number of parts is the session's number of shuffle
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.session import checkpoint_dir

PART = "__part"


def in_range_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with the number of each row's part; parts follow each other in ``order``.

    Rows that are equal in ``order`` share a part.  The result is checkpointed,
    because a lost part could otherwise come back with other borders.
    """
    checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *order).withColumn(PART, F.spark_partition_id()).checkpoint()


def numbered(df: DataFrame, order: Sequence[Column], ordinal_col: str = "ordinal") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1 and without gaps.  Rows
    that are equal in ``order`` are numbered in any order."""
    dealt = in_range_parts(df, order)
    sizes = dealt.groupBy(PART).agg(F.count("*").alias("__size"))
    earlier = Window.partitionBy(F.lit(0)).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(PART, F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(PART).orderBy(*order))
    return dealt.join(F.broadcast(before), PART).withColumn(ordinal_col, F.col("__before") + place) \
        .drop(PART, "__before")


def asof_match(left: DataFrame, right: DataFrame, left_date: str, right_date: str, by: Sequence[str] = (),
               direction: str = "nearest", tolerance: int | None = None) -> DataFrame:
    """Attach to each left row the right row with the nearest date.

    ``nearest`` takes the least number of days, the earlier date on a tie;
    ``backward`` the latest date that is not after the left row's.  A match
    more than ``tolerance`` days away does not count.  Of several right rows with
    one date the greatest counts.  Without a match, as for a null date or key,
    the right columns are null.

    Both sides are merged in the order of their dates.  The last and the next
    right row are carried over from part to part, and left rows of one date
    may lie in several parts, so neither a hot date nor a long gap matters.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError(f"unknown direction: {direction}")
    keys = [f"__by{i}" for i in range(len(by))]
    named = [F.col(k).alias(key) for k, key in zip(by, keys)]
    rest = [c for c in right.columns if c not in by and c != right_date]
    usable = right.dropna(subset=[right_date, *by])
    dated = usable.groupBy(*named, F.col(right_date).alias("__at")).agg(F.max(F.struct(right_date, *rest)).alias("__right"))
    asked = left.select(*named, F.col(left_date).alias("__at"), F.struct(*left.columns).alias("__left"),
                        F.xxhash64(*left.columns).alias("__spread"))
    order = [*map(F.col, keys), F.col("__at"), F.col("__left").isNotNull(), F.col("__spread")]
    merged = in_range_parts(dated.unionByName(asked, allowMissingColumns=True), order)

    by_date = [F.col("__at"), F.col("__left").isNotNull()]
    here = Window.partitionBy(*keys, PART)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    last = lambda window: F.last("__right", ignorenulls=True).over(window)
    rows = merged.withColumns({
        "__back": last(here.orderBy(*by_date).rowsBetween(*so_far)),
        "__ahead": last(here.orderBy(*(c.desc() for c in by_date)).rowsBetween(*so_far)),
    }).where(F.col("__left").isNotNull())

    edges = merged.groupBy(*keys, PART).agg(F.min("__right").alias("__first"), F.max("__right").alias("__last"))
    parts, others = Window.partitionBy(*(keys or [F.lit(0)])), (Window.unboundedPreceding, -1)
    carried = edges.select(
        *keys, PART, F.last("__last", ignorenulls=True).over(parts.orderBy(PART).rowsBetween(*others)).alias("__before"),
        F.last("__first", ignorenulls=True).over(parts.orderBy(F.desc(PART)).rowsBetween(*others)).alias("__after"))
    rows = rows.join(carried, [*keys, PART], "left")

    back, ahead = F.coalesce("__back", "__before"), F.coalesce("__ahead", "__after")
    days = lambda match: F.abs(F.datediff("__at", match[right_date]))
    match = back if direction == "backward" else \
        F.when(ahead.isNull() | (days(back) <= days(ahead)), back).otherwise(ahead)
    rows = rows.withColumn("__match", F.when(F.col("__at").isNotNull(), match))
    near = F.lit(True) if tolerance is None else days(F.col("__match")) <= tolerance
    return rows.select("__left.*", F.when(near, F.col("__match")).alias("__match")).select(
        *left.columns, *(F.col("__match")[c].alias(c) for c in (right_date, *rest)))
