"""When the stored price panels of areas have to be reloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.operators.joins import join_on_keys
from statpanel.parts import merge_parts
from statpanel.plans.lake import CPI_KEY, CPI_PANEL_COLUMNS, cpi_panel
from statpanel.sinks import new_version, write_table
from statpanel.sources.tables import read_table

GENERAL_LEVEL = 1
AREA_PARTS = 16


def reload_log(raw: DataFrame) -> DataFrame:
    """Replay every publication day: what it adds to and changes in each area's
    panel, and whether the panel has to be reloaded.

    ``raw`` has rows of known subdivisions.  A key changes only on days it is
    released, so one row per key and release carries everything; running totals give
    the state before each day.
    """
    released = raw.groupBy(*CPI_KEY, "release_date").agg(F.max(F.struct("loaded_at", "value")).alias("last"))
    key = Window.partitionBy(*CPI_KEY).orderBy("release_date")
    events = released.select(*CPI_KEY, "release_date", F.col("last.value").alias("value")).withColumns({
        "before": F.lag("value").over(key), "new": F.lag("release_date").over(key).isNull(),
        "until": F.lead("release_date").over(key)})
    changed = ~F.col("new") & (F.coalesce("value", F.lit(0.0)) != F.coalesce("before", F.lit(0.0)))
    moves = events.groupBy("area_id", "release_date").agg(
        F.count_if("new").alias("rows_added"), F.count_if(changed).alias("rows_changed"), F.max("period").alias("newest"))

    days = raw.agg(F.array_sort(F.collect_set("release_date"))).scalar()
    areas = moves.groupBy("area_id").agg(F.min("release_date").alias("since"))
    calendar = areas.withColumn("days", days).select(
        "area_id", F.explode(F.filter("days", lambda d: d >= F.col("since"))).alias("release_date"))
    area = Window.partitionBy("area_id").orderBy("release_date")
    states = calendar.join(moves, ["area_id", "release_date"], "left").fillna(0, ["rows_added", "rows_changed"]).withColumns({
        "rows_stored": F.sum("rows_added").over(area.rowsBetween(Window.unboundedPreceding, 0)),
        "period": F.max("newest").over(area.rowsBetween(Window.unboundedPreceding, -1))})

    general = events.where((F.col("subdivision_id") == GENERAL_LEVEL) & F.col("value").isNotNull()).select(
        "area_id", "period", F.col("release_date").alias("from"), "until")
    s, g = states.alias("s"), general.alias("g")
    holds = (F.col("s.area_id") == F.col("g.area_id")) & (F.col("s.period") == F.col("g.period")) & \
        (F.col("g.from") < F.col("s.release_date")) & (F.col("g.until").isNull() | (F.col("g.until") >= F.col("s.release_date")))
    missing = F.col("s.period").isNotNull() & F.col("g.from").isNull()
    log = s.join(g, holds, "left").select("s.area_id", "s.release_date", "rows_stored", "rows_added", "rows_changed",
                                          missing.alias("latest_missing"))
    return log.withColumn("reload", (F.col("rows_added") > 0) | (F.col("rows_changed") > 0) | F.col("latest_missing"))


def refill(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Truncate the panels of the batch's areas and fill them with the batch."""
    if stored is None:
        return batch
    return join_on_keys(stored.select(*batch.columns), batch.select("area_id").distinct(), ["area_id"], "left_anti").unionByName(batch)


def price_reload_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which areas' stored price panels each publication day reloads.

    The panels themselves are stored as of the day before the last one, and on
    the last day only those of the areas to reload are truncated and refilled.
    """
    hierarchy = read_table(spark, base_dir, "cpi_hierarchy")
    raw = read_table(spark, base_dir, "cpi_values").join(F.broadcast(hierarchy.select("subdivision_id")), "subdivision_id", "left_semi")
    log = write_table(reload_log(raw), spark, "price_reload_log")
    last = log.agg(F.max("release_date")).scalar()
    due = log.where((F.col("release_date") == last) & F.col("reload")).select("area_id")
    table, part = new_version(spark, "area_price_panels"), F.pmod(F.xxhash64("area_id"), F.lit(AREA_PARTS))
    merge_parts(spark, table, cpi_panel(raw.where(F.col("release_date") < last), hierarchy).select(*CPI_PANEL_COLUMNS), part, refill, 0)
    merge_parts(spark, table, cpi_panel(raw, hierarchy).join(due, "area_id", "left_semi").select(*CPI_PANEL_COLUMNS), part, refill, 1)
    return log
