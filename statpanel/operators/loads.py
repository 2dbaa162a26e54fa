"""Incremental load policies as pure functions of the stored and incoming rows.

Most take one frame with both sides of every key (:func:`latest_sides`,
:func:`both_sides`), so a raw feed is read once.  Each policy returns the rows to write (or the new table state) without
touching storage, so it can be checked against SQL and replayed safely; the
plans pair them with the writers in :mod:`statpanel.sinks`.  Every policy is a
join or an aggregate keyed by the table key, so none of them collects the table's
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.operators.joins import join_on_keys


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   keep_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order_cols`` (nulls lowest).

    Implemented as a grouped ``max`` of a struct led by the order columns:
    partial aggregation runs before the shuffle, so exact repeats, reloads and
    a key holding a large share of the rows cost no more than one row each
    per task.  The result does not depend on input order when the order
    columns plus ``keep_cols`` break every tie.
    """
    keep = [c for c in (keep_cols if keep_cols is not None else df.columns)
            if c not in keys and c not in order_cols]
    packed = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in keep]))
    return (df.groupBy(*keys).agg(packed.alias("__last"))
            .select(*keys, *[F.col("__last." + c).alias(c) for c in [*order_cols, *keep]]))


def new_keys(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored in the target yet (anti join)."""
    return batch.join(target.select(*keys), on=list(keys), how="left_anti")


def replace_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete the stored rows of every batch key, then insert the batch rows."""
    kept = join_on_keys(target, batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def latest_sides(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], keep_cols: Sequence[str],
                 stored: Column, batch: Column | None = None) -> DataFrame:
    """Both sides of an incremental load from one scan and one shuffle.

    Per key, ``stored`` is the latest of the rows where ``stored`` holds and
    ``batch`` the latest of those where ``batch`` holds (all rows by default),
    each a struct, null when the side has no such row.
    """
    packed = F.struct(*order_cols, *keep_cols)
    return df.groupBy(*keys).agg(F.max(F.when(stored, packed)).alias("stored"),
                                 F.max(packed if batch is None else F.when(batch, packed)).alias("batch"))


def both_sides(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The frame of :func:`latest_sides` from a stored table and a batch."""
    def side(df: DataFrame, name: str) -> DataFrame:
        rest = [c for c in df.columns if c not in keys]
        return df.select(*keys, F.struct(F.lit(True).alias("__present"), *rest).alias(name))

    return side(target, "stored").join(side(batch, "batch"), list(keys), "full")


def side_rows(sides: DataFrame, side: str | Column) -> DataFrame:
    """One side as plain rows: the keys and the fields of its struct."""
    row = F.col(side) if isinstance(side, str) else side
    keys = [c for c in sides.columns if c not in ("stored", "batch")]
    return sides.select(*keys, row.alias("__row")).where(F.col("__row").isNotNull()) \
        .select(*keys, "__row.*").drop("__present")


def append_after_max(sides: DataFrame, series_keys: Sequence[str], date_col: str) -> DataFrame:
    """Batch rows dated after the latest stored date of their series.

    Series without stored rows append everything.
    """
    latest = F.max(F.when(F.col("stored").isNotNull(), F.col(date_col))).over(Window.partitionBy(*series_keys))
    later = sides.withColumn("__max", latest).where(F.col("__max").isNull() | (F.col(date_col) > F.col("__max")))
    return side_rows(later.drop("__max"), "batch")


def append_tail(sides: DataFrame, series_keys: Sequence[str], order_col: str) -> DataFrame:
    """Count-based append: per series, the batch rows ranked (by ``order_col``)
    beyond the number of rows already stored.

    A series whose batch is not longer than its stored side appends nothing;
    revisions of stored periods are not picked up, which is the known limit
    of count-based loads.
    """
    series = Window.partitionBy(*series_keys)
    so_far = series.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sides.withColumns({"__pos": F.count("batch").over(so_far), "__stored": F.count("stored").over(series)})
    return side_rows(ranked.where(F.col("__pos") > F.col("__stored")).drop("__pos", "__stored"), "batch")


def replace_partitions(sides: DataFrame, part_col: Column, flag_col: str = "from_batch") -> DataFrame:
    """Partition-level reload: a partition comes from the batch when its row
    count differs from the stored one (or only the batch has it); otherwise the
    stored rows stay, even with different values.

    Only the decisions, one row per partition of the table, are sent around:
    the rows stay in the tasks that read them, however large a partition is."""
    parted = sides.withColumn("__part", part_col)
    taken = parted.groupBy("__part").agg(F.count("stored").alias("s"), F.count("batch").alias("b")) \
        .select("__part", ((F.col("b") > 0) & (F.col("b") != F.col("s"))).alias(flag_col))
    decided = parted.join(F.broadcast(taken), parted["__part"].eqNullSafe(taken["__part"])).drop("__part")
    rows = side_rows(decided, F.when(F.col(flag_col), F.col("batch")).otherwise(F.col("stored")))
    return rows.select(*[c for c in rows.columns if c != flag_col], flag_col)


def upsert(sides: DataFrame, value_cols: Sequence[str], status_col: str = "status") -> DataFrame:
    """Merge a batch into a table by key and say what happened to every key.

    Matched keys take the batch's values (an incoming null overwrites);
    batch-only keys are inserted; stored-only keys stay.  ``status`` is
    'inserted', 'updated' (some value differs, nulls equal each other),
    'unchanged' or 'kept'.
    """
    in_t, in_b = F.col("stored").isNotNull(), F.col("batch").isNotNull()
    differs = F.lit(False)
    for c in value_cols:
        differs = differs | ~F.col("stored." + c).eqNullSafe(F.col("batch." + c))
    status = (F.when(in_b & ~in_t, "inserted").when(in_b & differs, "updated")
              .when(in_b, "unchanged").otherwise("kept"))
    keys = [c for c in sides.columns if c not in ("stored", "batch")]
    return sides.where(in_t | in_b).select(
        *keys, *[F.when(in_b, F.col("batch." + c)).otherwise(F.col("stored." + c)).alias(c) for c in value_cols],
        status.alias(status_col))


def fingerprint(df: DataFrame) -> DataFrame:
    """One row (rows, digest) that tells whether two tables hold the same rows.

    The digest adds up two hashes of every row and of the column names and types, so
    neither the order of the rows nor their partitions matter, and repeats count.
    Columns must be of types that Spark can hash, which excludes maps.
    """
    values = [F.col(c) for c in df.columns]
    row = [F.lit(df.schema.simpleString()), *values, *(v.isNull() for v in values)]  # hashes skip nulls
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)")), F.lit(0)) for seed in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *(s.cast("string") for s in sums)).alias("digest"))


def multiset_difference_counts(left: DataFrame, right: DataFrame,
                               group_cols: Sequence[str], compare_cols: Sequence[str]) -> DataFrame:
    """Per group, how many rows of ``left`` have no match in ``right`` and the
    reverse, comparing rows as multisets of ``compare_cols``.

    Counted with one aggregate of row multiplicities per side and a full
    join, which is the distributed form of ``exceptAll`` in both directions.
    """
    cols = [*group_cols, *compare_cols]
    lc = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("__ln"))
    rc = right.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rn"))
    rc = rc.select(*[F.col(c).alias("__r_" + c) for c in cols], "__rn")
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col("__r_" + c))
        cond = e if cond is None else cond & e
    j = lc.join(rc, on=cond, how="full")
    g = [F.coalesce(F.col(c), F.col("__r_" + c)).alias(c) for c in group_cols]
    ln = F.coalesce(F.col("__ln"), F.lit(0))
    rn = F.coalesce(F.col("__rn"), F.lit(0))
    return (j.select(*g, F.greatest(ln - rn, F.lit(0)).alias("only_left"),
                     F.greatest(rn - ln, F.lit(0)).alias("only_right"))
            .groupBy(*group_cols)
            .agg(F.sum("only_left").cast("bigint").alias("only_left"),
                 F.sum("only_right").cast("bigint").alias("only_right")))


def keys_added(df: DataFrame, keys: Sequence[str], stored: Column) -> DataFrame:
    """One-row count of the keys none of whose rows is ``stored`` yet; null key
    parts match each other."""
    return (df.groupBy(*keys).agg(F.max(F.coalesce(stored, F.lit(False))).alias("known"))
            .where(~F.col("known")).agg(F.count(F.lit(1)).cast("bigint").alias("rows_added")))
