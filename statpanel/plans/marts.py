"""Cross-feed marts: the monthly indicator grid, the incremental-run
summary, dashboard series export and bulletin month labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.formatting import month_label_es
from statpanel.operators.joins import month_spine
from statpanel.operators.loads import keys_added
from statpanel.plans.lake import (CPI_KEY, FX_KEY, JOBS_KEY, clean_sector, general_level,
                                  read_cpi_panel, read_current_quotes, read_jobs_lake)
from statpanel.sinks import new_version, write_table
from statpanel.sources.tables import read_table

SERIES_EXPORT_START = "2018-12-01"
# Rows known by the end of 2023 (UTC) form the stored side of every incremental load.
STORED_BEFORE = "2024-01-01T00:00:00Z"
STORED_LAST_FILE = "puestos_depto_sector_202312.csv"


def monthly_indicator_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """National price level, registered jobs, mean wage and official exchange
    rate side by side on one monthly calendar."""
    cpi = general_level(read_cpi_panel(spark, base_dir), [1]) \
        .select("period", F.col("value").alias("cpi"))
    waged = F.when((F.col("jobs") > 0) & F.col("mean_wage").isNotNull(), F.col("jobs"))
    jobs = read_jobs_lake(spark, base_dir).groupBy("period").agg(
        F.sum("jobs").alias("jobs"), (F.sum(waged * F.col("mean_wage")) / F.sum(waged)).alias("wage"))
    fx = read_current_quotes(spark, base_dir).where(F.col("series") == "oficial") \
        .groupBy(F.trunc("day", "month").alias("period")).agg(F.avg("sell").alias("fx"))
    return side_by_side([cpi, jobs, fx], "period")


def side_by_side(series: list[DataFrame], month: str) -> DataFrame:
    """The columns of monthly ``series`` on one calendar, from the earliest to the
    latest month in which any has a value; each is read once.

    Every series has at most one row a month, so all months together are one
    small row, from which the calendar is spread out.
    """
    names = [c for s in series for c in s.columns if c != month]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), series)
    months = together.groupBy(month).agg(*[F.max(c).alias(c) for c in names]) \
        .where(F.coalesce(*[F.col(c).cast("double") for c in names]).isNotNull())
    held = months.agg(F.min(month).alias("s"), F.max(month).alias("e"),
                      F.map_from_entries(F.collect_list(F.struct(month, F.struct(*names)))).alias("of"))
    calendar = held.where(F.col("s").isNotNull()).select(
        "of", F.explode(F.sequence("s", "e", F.expr("interval 1 month"))).alias(month))
    return calendar.select(month, F.try_element_at("of", F.col(month)).alias("row")) \
        .select(month, *[F.col("row")[c].alias(c) for c in names])


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows added per lake table by the incremental run after 2023, and
    whether every table changed (the gate for marts and bulletins)."""
    cut = F.lit(STORED_BEFORE).cast("timestamp")
    known = F.broadcast(read_table(spark, base_dir, "cpi_hierarchy").select("subdivision_id"))
    prices = read_table(spark, base_dir, "cpi_values").join(known, "subdivision_id", "left_semi")
    lines = read_table(spark, base_dir, "dept_jobs").withColumn("sector_code", clean_sector(F.col("sector_code")))
    cpi = keys_added(prices, CPI_KEY, F.col("loaded_at") < cut)
    jobs = keys_added(lines, JOBS_KEY, F.col("source_file") <= STORED_LAST_FILE)
    fx = keys_added(read_table(spark, base_dir, "fx_quotes"), FX_KEY, F.col("scraped_at") < cut)
    rows = (cpi.select(F.lit("cpi").alias("table_name"), "rows_added")
            .unionByName(jobs.select(F.lit("dept_jobs").alias("table_name"), "rows_added"))
            .unionByName(fx.select(F.lit("fx_quotes").alias("table_name"), "rows_added")))
    changed = F.col("rows_added") > 0
    everything = Window.partitionBy(F.lit(0))
    return rows.select("table_name", "rows_added", changed.alias("changed"),
                       F.bool_and(changed).over(everything).alias("all_changed"))


def series_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dashboard row per price series with its monthly values since
    2018-12 in date order, gaps kept as nulls; written as JSON files."""
    panel = read_cpi_panel(spark, base_dir)
    start = F.lit(SERIES_EXPORT_START).cast("date")
    keys = ["area_id", "subdivision_id"]
    last = panel.groupBy(*keys).agg(F.max("period").alias("last_period")) \
        .where(F.col("last_period") >= start)
    spine = month_spine(last.withColumn("first_period", start), "first_period", "last_period")
    j = spine.join(panel.select(*keys, "period", "value"), [*keys, "period"], "left")
    out = j.groupBy(*keys, "first_period", "last_period").agg(
        F.array_sort(F.collect_list(F.struct("period", "value"))).alias("pts"))
    out = out.select(*keys, "first_period", "last_period",
                     F.transform("pts", lambda p: p["value"]).alias("values"))
    written = write_table(out, spark, "cpi_series_export")
    written.write.json(new_version(spark, "cpi_series_export_json"))
    return written


def month_labels_es(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spanish month labels of every price period in the bulletin styles."""
    periods = read_table(spark, base_dir, "cpi_values").select("period").distinct()
    return periods.select("period", *[month_label_es("period", s).alias(f"{s}_label")
                                      for s in ("long", "short", "upper", "numeric")])
