"""Regional poverty lines: the food (cba) and total (cbt) baskets per adult and
per household, estimated for a region that stopped publishing, with changes and
the nearest regional price level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.parsing import excel_serial_date, parse_number_es
from statpanel.operators.loads import latest_per_key
from statpanel.operators.ranges import asof_match
from statpanel.operators.series import period_changes, ratio_extrapolate
from statpanel.plans.jobs import province_wages
from statpanel.plans.lake import general_level, read_cpi_panel, read_current_quotes, read_jobs_lake
from statpanel.plans.workbook_panels import fixed_columns, report_cells
from statpanel.sinks import write_table

# Adult-equivalent units of the reference household.
HOUSEHOLD_FACTOR = 3.09
CAPITAL_REGION, NORTH_EAST = 2, 4
SERIES = ["doc_id", "region_id", "basket"]


def published_baskets(cells: DataFrame) -> DataFrame:
    """(doc_id, region_id, basket, period, adult, household) of every basket workbook.

    The capital region's baskets stand on sheet 0 per adult and on sheet 3 per
    household, the north-eastern region's on sheet 4 per adult.  Sheets are
    matched by their month, so a gap in one does not shift the others.
    """
    rows = fixed_columns(cells, date=0, c1=1, c2=2, c3=3, c6=6).withColumn("period", excel_serial_date("date"))

    def cell(sheet: int, column: str) -> Column:
        return F.max(F.when(F.col("sheet") == sheet, parse_number_es(column)))

    def basket(region: int, name: str, adult: str, household: Column) -> Column:
        return F.struct(F.lit(region).alias("region_id"), F.lit(name).alias("basket"), F.col(adult).alias("adult"),
                        household.cast("double").alias("household"))

    by_month = rows.where(F.col("period").isNotNull()).groupBy("doc_id", "period").agg(
        cell(0, "c1").alias("cba"), cell(0, "c3").alias("cbt"), cell(3, "c2").alias("home_cba"),
        cell(3, "c6").alias("home_cbt"), cell(4, "c1").alias("north_cba"), cell(4, "c2").alias("north_cbt"))
    baskets = [basket(CAPITAL_REGION, b, b, F.col("home_" + b)) for b in ("cba", "cbt")] + \
              [basket(NORTH_EAST, b, "north_" + b, F.lit(None)) for b in ("cba", "cbt")]
    return by_month.select("doc_id", "period", F.explode(F.array(*baskets)).alias("b")) \
        .select("doc_id", "b.region_id", "b.basket", "period", "b.adult", "b.household")


def estimate_region(baskets: DataFrame, region: int, driver: int, cutoff: str, n_base: int = 6) -> DataFrame:
    """Replace a region's baskets after ``cutoff`` by the driver region's, times
    the ratio of their sums over the last ``n_base`` months that both published.
    ``estimated`` marks these rows."""
    key = F.concat_ws("|", "doc_id", "basket")
    target = baskets.where(F.col("region_id") == region).select(
        "doc_id", "basket", "period", F.col("adult").alias("target_value"), key.alias("driver_key"))
    leader = baskets.where(F.col("region_id") == driver).select(
        key.alias("driver_key"), "period", F.col("adult").alias("driver_value"))
    later = ratio_extrapolate(target, leader, ["doc_id", "basket"], "period", cutoff, n_base).select(
        "doc_id", F.lit(region).alias("region_id"), "basket", "period", F.col("estimated_value").alias("adult"),
        F.lit(None).cast("double").alias("household"), F.lit(True).alias("estimated"))
    kept = baskets.where((F.col("region_id") != region) | (F.col("period") <= F.lit(cutoff).cast("date")))
    return kept.withColumn("estimated", F.lit(False)).unionByName(later)


def with_price_levels(baskets: DataFrame, regional_cpi: DataFrame) -> DataFrame:
    """Add household values, changes as fractions, and the region's price level
    (region_id, period, value) of the nearest month with its changes."""
    home = F.coalesce("household", F.col("adult") * HOUSEHOLD_FACTOR)
    changed = period_changes(baskets.withColumn("household", home), SERIES, "period", "adult", scale=1.0, suffix="")
    levels = period_changes(regional_cpi, ["region_id"], "period", "value", bases=("mom", "yoy"), scale=1.0, suffix="")
    levels = levels.where(F.col("value").isNotNull()).select(
        "region_id", F.col("period").alias("cpi_period"), F.col("value").alias("cpi"), F.col("mom").alias("cpi_mom"),
        F.col("yoy").alias("cpi_yoy"))
    return asof_match(changed, levels, "period", "cpi_period", by=["region_id"])


def poverty_lines(spark: SparkSession, base_dir: str, cutoff: str = "2023-12-01") -> DataFrame:
    """Poverty lines of the capital and the north-eastern region from every basket
    workbook; the latter stopped publishing after ``cutoff``."""
    published = write_table(published_baskets(report_cells(spark, base_dir, "canastas")), spark, "published_baskets")
    cpi = general_level(read_cpi_panel(spark, base_dir), [CAPITAL_REGION, NORTH_EAST]).select(
        F.col("area_id").cast("int").alias("region_id"), "period", "value")
    lines = with_price_levels(estimate_region(published, NORTH_EAST, CAPITAL_REGION, cutoff), cpi)
    return write_table(lines, spark, "poverty_lines")


def wage_purchasing_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each province's mean wage buys: total household baskets (of the
    nearest month, at most 31 days away) and dollars at the official and the
    parallel rate (the latest up to the month's end)."""
    wages = province_wages(read_jobs_lake(spark, base_dir)).withColumnRenamed("nominal_wage", "wage")
    wages = write_table(wages, spark, "province_wages")  # the months are matched twice, then joined
    sheet = report_cells(spark, base_dir, "canastas").where((F.col("sheet") == 3) & (F.col("row") >= 7))
    published = fixed_columns(sheet, date=0, total=6).select(
        "doc_id", "row", excel_serial_date("date").alias("basket_date"), parse_number_es("total").alias("basket")).dropna()
    baskets = latest_per_key(published, ["basket_date"], ["doc_id", "row"], ["basket"]).select("basket_date", "basket")
    rates = read_current_quotes(spark, base_dir).where(F.col("series").isin("oficial", "blue") & F.col("sell").isNotNull()) \
        .groupBy("series", F.col("day").alias("rate_day")).agg(F.avg("sell").alias("rate"))
    months = wages.select("period").distinct()
    asked = months.select("period", F.last_day("period").alias("end"), F.explode(F.array(F.lit("oficial"), F.lit("blue"))).alias("series"))
    latest = asof_match(asked, rates, "end", "rate_day", by=["series"], direction="backward") \
        .groupBy("period").agg(*[F.max(F.when(F.col("series") == s, F.col("rate"))).alias(s) for s in ("oficial", "blue")])
    around = asof_match(months, baskets, "period", "basket_date", tolerance=31).join(latest, "period")
    return wages.join(around, "period").select(
        "province_id", "period", "wage", "basket_date", "basket", F.try_divide("wage", "basket").alias("baskets"),
        F.try_divide("wage", "oficial").alias("official_usd"), F.try_divide("wage", "blue").alias("parallel_usd"))
