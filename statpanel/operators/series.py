"""Window operators over monthly and daily series.

A monthly series is keyed by ``keys`` and a month date; the month index
``year * 12 + month - 1`` turns calendar offsets into range frames, so
"one month earlier" means the calendar month, never the previous row, and
gaps are never bridged.  All bases of one call share a single window
specification, hence one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(c: Column | str) -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return F.year(d) * 12 + F.month(d) - 1


def _rel(value: Column, base: Column, scale: float) -> Column:
    """``scale * (value / base - 1)``; null when either is null or base is 0."""
    return F.when(base != 0, (value / base - 1.0) * F.lit(scale))


def with_calendar_bases(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                        bases: Sequence[str] = ("mom", "yoy", "ytd"),
                        prefix: str = "base_") -> DataFrame:
    """Add ``base_mom``, ``base_yoy`` and ``base_ytd``: the series' value one
    calendar month earlier, twelve months earlier and in the previous December.

    The frame is unique per (keys, month); a missing month gives a null base.
    """
    m = "__m"
    out = df.withColumn(m, month_index(date_col))
    w = Window.partitionBy(*keys).orderBy(F.col(m))
    v = F.col(value_col)
    exprs = {}
    if "mom" in bases:
        exprs[prefix + "mom"] = F.max(v).over(w.rangeBetween(-1, -1))
    if "yoy" in bases:
        exprs[prefix + "yoy"] = F.max(v).over(w.rangeBetween(-12, -12))
    if "ytd" in bases:
        exprs[prefix + "ytd"] = F.max(F.when(F.month(date_col) == 12, v)) \
            .over(w.rangeBetween(-12, -1))
    return out.withColumns(exprs).drop(m)


def period_changes(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                   bases: Sequence[str] = ("mom", "yoy", "ytd"), scale: float = 100.0,
                   suffix: str = "_pct", diffs: bool = False,
                   keep_bases: bool = False) -> DataFrame:
    """Monthly, yearly and year-to-date change of every series in ``df``.

    Adds ``<base><suffix>`` = ``scale * (value / base - 1)`` per requested
    base (``scale`` 100 gives percents, 1 fractions) and, with ``diffs``,
    ``<base>_diff`` = value - base.  A change is null when the value or the
    base is null, the base month is absent, or (for ratios) the base is 0.
    """
    out = with_calendar_bases(df, keys, date_col, value_col, bases)
    v = F.col(value_col)
    cols = {}
    for b in bases:
        base = F.col("base_" + b)
        cols[b + suffix] = _rel(v, base, scale)
        if diffs:
            cols[b + "_diff"] = v - base
    out = out.withColumns(cols)
    if not keep_bases:
        out = out.drop(*["base_" + b for b in bases])
    return out


def carry_forward(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, out_col: str) -> DataFrame:
    """Fill missing values with the series' last known one: adds ``out_col``, and
    ``carried`` where it is not the row's own.  Later values never fill earlier rows."""
    so_far = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = df.withColumn(out_col, F.last(value_col, ignorenulls=True).over(so_far))
    return known.withColumn("carried", F.col(value_col).isNull() & F.col(out_col).isNotNull())


def previous_observation(df: DataFrame, keys: Sequence[str], order_col: str,
                         value_col: str, prefix: str = "previous_") -> DataFrame:
    """Previous row of the same series by ``order_col``, whatever the gap.

    Adds ``previous_<order_col>`` and ``previous_<value_col>``, used for daily
    quotes where weekends and holidays leave irregular gaps.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col))
    return df.withColumns({
        prefix + order_col: F.lag(order_col).over(w),
        prefix + value_col: F.lag(value_col).over(w),
    })


def compound_rates(df: DataFrame, keys: Sequence[str], order_col: str, rate_col: str,
                   out_col: str = "compounded_pct") -> DataFrame:
    """Running compounded change of percent rates, never reset.

    ``(product of (1 + r/100) up to this row - 1) * 100`` over the non-null
    rates; null where the rate is null, and the product resumes afterwards
    (10, null, 10 gives 10, null, 21).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.col(rate_col)
    running = F.product(F.when(r.isNotNull(), 1.0 + r / 100.0).otherwise(F.lit(1.0))).over(w)
    return df.withColumn(out_col, F.when(r.isNotNull(), (running - 1.0) * 100.0))


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The first row of every key in an explicit order (file order, say).

    Built as a grouped ``min`` of a struct led by the order columns, so Spark
    aggregates partially before the shuffle and a hot key never has to be
    sorted in one task.
    """
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.min(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others]))
    return (df.groupBy(*keys).agg(packed.alias("__first"))
            .select(*keys, *[F.col("__first." + c).alias(c) for c in [*order_cols, *others]]))


def latest_n(df: DataFrame, keys: Sequence[str], order_col: str, n: int,
             rank_col: str = "recency") -> DataFrame:
    """The ``n`` latest rows of every key; ``recency`` 1 is the latest.

    Spark plans the rank filter as a group limit, so each task keeps at most
    ``n`` rows per key before the final window.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))


def zscore_by_group(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    out_col: str = "zscore") -> DataFrame:
    """``(v - mean) / sample standard deviation`` within each group.

    The group statistics are an aggregate joined back on the group key rather
    than a window, so a group holding a large share of the rows is reduced by
    partial aggregation instead of being sorted in one task.  Null when the
    group has fewer than 2 values or no spread.
    """
    v = F.col(value_col)
    stats = df.groupBy(*group_cols).agg(
        F.avg(v).alias("__mean"), F.stddev_samp(v).alias("__sd"), F.count(v).alias("__n"))
    joined = df.join(stats, on=list(group_cols), how="left")
    z = F.when((F.col("__n") >= 2) & (F.col("__sd") != 0) & v.isNotNull(),
               (v - F.col("__mean")) / F.col("__sd"))
    return joined.withColumn(out_col, z).drop("__mean", "__sd", "__n")


def ratio_extrapolate(target: DataFrame, driver: DataFrame, keys: Sequence[str],
                      date_col: str, cutoff: str | Column, n_base: int = 6) -> DataFrame:
    """Estimate a target series after ``cutoff`` from a driver series.

    ``target`` has (keys, date, target_value, driver_key) and ``driver`` has
    (driver_key, date, driver_value).  The base months are the ``n_base``
    latest months at or before the cutoff where both values are non-null;
    after the cutoff ``estimated = driver * sum(target) / sum(driver)`` over
    the base months.  Returns one row per target key and driver month after
    the cutoff, with ``driver_value``, ``observed_value`` and
    ``estimated_value``.  ``cutoff`` is a date string or a date Column (for
    example a scalar subquery).
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("date")
    pairs = (target.alias("t").join(driver.alias("d"),
                                    (F.col("t.driver_key") == F.col("d.driver_key"))
                                    & (F.col("t." + date_col) == F.col("d." + date_col)))
             .where((F.col("t." + date_col) <= cut)
                    & F.col("t.target_value").isNotNull() & F.col("d.driver_value").isNotNull())
             .select(*[F.col("t." + k).alias(k) for k in keys],
                     F.col("t." + date_col).alias(date_col),
                     F.col("t.target_value"), F.col("d.driver_value")))
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    base = (pairs.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n_base)
            .groupBy(*keys).agg(F.sum("target_value").alias("__t_sum"),
                                F.sum("driver_value").alias("__d_sum")))
    series = target.select(*keys, "driver_key").distinct()
    after = (series.join(driver.where(F.col(date_col) > cut), "driver_key")
             .join(target.select(*keys, date_col, F.col("target_value").alias("observed_value")),
                   on=[*keys, date_col], how="left")
             .join(base, on=list(keys), how="left"))
    est = F.when((F.col("__d_sum") != 0) & F.col("driver_value").isNotNull(),
                 F.col("driver_value") * F.col("__t_sum") / F.col("__d_sum"))
    return after.select(*keys, date_col, "driver_value", "observed_value",
                        est.alias("estimated_value"))


def parallel_rankings(df: DataFrame, keys: Sequence[str], label_col: str,
                      metrics: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Rank labels within each key by several metrics independently.

    Each metric is ranked descending (nulls last, ties by label ascending);
    row k holds the kth label and value of every metric side by side, as the
    bulletin tables print them.  Columns: keys, rank, then
    ``<metric>_label`` and ``<metric>`` per metric.
    """
    parts = []
    for metric in metrics:
        w = Window.partitionBy(*keys).orderBy(F.col(metric).desc_nulls_last(),
                                              F.col(label_col).asc())
        parts.append(df.select(*keys, F.row_number().over(w).alias(rank_col),
                               F.col(label_col).alias(metric + "_label"), F.col(metric)))
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, on=[*keys, rank_col], how="full")
    return out


def per_capita(values: DataFrame, population: DataFrame, keys: Sequence[str], value_col: str,
               population_col: str = "population", value_scale: float = 1000.0,
               per: float = 1000.0, month: int = 1) -> DataFrame:
    """Values per ``per`` inhabitants in the given month of each year.

    ``values`` has (keys, period, value) with the value in units of
    ``value_scale`` (jobs in thousands by default); ``population`` has
    (keys, year, population).  Result: value * value_scale / population * per,
    null when the population is missing or 0.  Total rows must be excluded by
    the caller so that national totals are not counted twice.
    """
    v = values.where(F.month("period") == month).withColumn("year", F.year("period"))
    j = v.join(population, [*keys, "year"], "left")
    rate = F.when(F.col(population_col) != 0,
                  F.col(value_col) * value_scale / F.col(population_col) * per)
    return j.select(*values.columns, population_col, rate.alias("per_thousand"))
