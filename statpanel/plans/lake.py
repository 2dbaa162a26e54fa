"""Lake panels: the effective, deduplicated version of each raw feed.

Raw feeds repeat rows (reloads), revise values in later releases and carry
suppression codes.  These builders pick one effective row per key with a
partial-aggregating ``max(struct(...))`` and are shared by every mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.operators.cleaning import clamp_negative
from statpanel.operators.loads import latest_per_key, latest_sides
from statpanel.sources.tables import read_table

CPI_KEY = ["period", "area_id", "subdivision_id"]
JOBS_KEY = ["period", "department_id", "sector_code"]
FX_KEY = ["series", "source", "day"]

CPI_PANEL_COLUMNS = ["period", "area_id", "region_id", "category_id", "division_id",
                     "subdivision_id", "value", "release_date"]
JOBS_COLUMNS = ["period", "department_id", "province_id", "sector_code", "jobs", "mean_wage",
                "source_file"]
FX_COLUMNS = ["series", "source", "day", "buy", "sell", "scraped_at"]


# ---------------------------------------------------------------- prices

def effective_cpi(raw: DataFrame) -> DataFrame:
    """One row per (period, area, subdivision): the latest release, then the
    latest load, then the largest value (nulls last).  A null effective value
    stays null; older releases are never used as a fallback."""
    return latest_per_key(raw, CPI_KEY, ["release_date", "loaded_at", "value"], ["region_id"])


def cpi_panel(raw: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Effective price panel with hierarchy codes; unknown subdivisions drop out.

    The hierarchy is a fixed 45-row dimension, so it is broadcast.
    """
    h = F.broadcast(hierarchy.select("subdivision_id", "category_id", "division_id"))
    return effective_cpi(raw).join(h, "subdivision_id", "inner").select(*CPI_PANEL_COLUMNS)


def cpi_quarantine(raw: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Raw price rows whose subdivision is not in the hierarchy."""
    return raw.join(F.broadcast(hierarchy.select("subdivision_id")), "subdivision_id",
                    "left_anti")


def read_cpi_panel(spark: SparkSession, base_dir: str,
                   raw_filter=None) -> DataFrame:
    raw = read_table(spark, base_dir, "cpi_values")
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    return cpi_panel(raw, read_table(spark, base_dir, "cpi_hierarchy"))


def general_level(panel: DataFrame, areas: list[int] | None = None) -> DataFrame:
    """The general-level (subdivision 1) rows of the panel, optionally for some areas."""
    out = panel.where(F.col("subdivision_id") == 1)
    if areas is not None:
        out = out.where(F.col("area_id").isin(areas))
    return out


# ---------------------------------------------------------------- jobs

def clean_sector(c) -> F.Column:
    """Trimmed sector code; 's/d' (no data) in any case becomes null."""
    t = F.trim(c)
    return F.when(F.lower(t) != "s/d", t)


def jobs_lake(raw: DataFrame) -> DataFrame:
    """Clean jobs table, one row per (period, department, sector).

    The effective line comes from the latest file (file names sort by month),
    then the largest jobs, then the largest wage, nulls last; re-sent lines
    thus replace earlier ones.  Negative suppression codes (-99) become 0
    after the choice; nulls stay null.
    """
    cleaned = raw.withColumn("sector_code", clean_sector(F.col("sector_code")))
    eff = latest_per_key(cleaned, JOBS_KEY, ["source_file", "jobs", "mean_wage"],
                         ["province_id"])
    return eff.select(
        "period", "department_id", "province_id", "sector_code",
        clamp_negative("jobs").alias("jobs"), clamp_negative("mean_wage").alias("mean_wage"),
        "source_file")


def jobs_sides(raw: DataFrame, stored: Column) -> DataFrame:
    """The jobs lake as built from the ``stored`` lines and from all lines."""
    cleaned = raw.withColumn("sector_code", clean_sector(F.col("sector_code")))
    sides = latest_sides(cleaned, JOBS_KEY, ["source_file", "jobs", "mean_wage"], ["province_id"], stored)

    def published(side: str) -> Column:
        row = F.struct(F.col(side + ".province_id"), clamp_negative(side + ".jobs").alias("jobs"),
                       clamp_negative(side + ".mean_wage").alias("mean_wage"))
        return F.when(F.col(side).isNotNull(), row)

    return sides.withColumns({side: published(side) for side in ("stored", "batch")})


def read_jobs_lake(spark: SparkSession, base_dir: str, raw_filter=None) -> DataFrame:
    raw = read_table(spark, base_dir, "dept_jobs")
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    return jobs_lake(raw)


def unknown_department_lines(raw: DataFrame, departments: DataFrame) -> DataFrame:
    """Raw job lines whose department is missing from the dictionary."""
    return raw.join(departments.select("department_id"), "department_id", "left_anti")


def national_wage(lake: DataFrame) -> DataFrame:
    """Jobs-weighted national mean wage per period over lines with jobs > 0
    and a wage: sum(jobs x wage) / sum(jobs)."""
    ok = lake.where((F.col("jobs") > 0) & F.col("mean_wage").isNotNull())
    return ok.groupBy("period").agg(
        (F.sum(F.col("jobs") * F.col("mean_wage")) / F.sum("jobs")).alias("wage"))


# ---------------------------------------------------------------- quotes

def current_quotes(raw: DataFrame) -> DataFrame:
    """One quote per (series, house, day): the latest scrape, then the largest
    sell, then the largest buy, nulls last.  A later scrape with a null sell
    replaces an earlier non-null one."""
    return latest_per_key(raw, FX_KEY, ["scraped_at", "sell", "buy"], []) \
        .select(*FX_COLUMNS)


def read_current_quotes(spark: SparkSession, base_dir: str, raw_filter=None) -> DataFrame:
    raw = read_table(spark, base_dir, "fx_quotes")
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    return current_quotes(raw)
