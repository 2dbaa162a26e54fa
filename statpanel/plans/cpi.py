"""Consumer price jobs: lake load, change history, bulletin, rankings,
weighted national index, compounding, profiles, revisions, extrapolation,
deflators and the inflation comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.formatting import cut_decimals
from statpanel.operators.loads import latest_sides, upsert
from statpanel.operators.series import (compound_rates, month_index, period_changes,
                                        ratio_extrapolate)
from statpanel.plans.lake import (CPI_KEY, CPI_PANEL_COLUMNS, cpi_panel, cpi_quarantine, general_level,
                                  read_cpi_panel)
from statpanel.sinks import write_table
from statpanel.sources.tables import read_table

REGION_AREAS = [2, 3, 4, 5, 6, 7]
# Published fixed weights of the six regions in the national index (they sum to 1.001).
REGION_WEIGHTS = {2: 0.447, 3: 0.342, 4: 0.045, 5: 0.069, 6: 0.052, 7: 0.046}
# Deflation basket: retail measure -> CPI subdivisions averaged with equal weights.
# Electronics always uses area 2, the only region that publishes subdivision 38.
RETAIL_BASKET = [
    ("total", [1]), ("other", [1]), ("drinks", [13, 15]), ("groceries", [4, 7, 10]),
    ("bakery", [4]), ("dairy", [6]), ("meat", [5]), ("produce", [9]),
    ("prepared_food", [43]), ("cleaning", [26, 45]), ("clothing", [17]),
    ("electronics", [38]),
]
FIXED_AREA_MEASURES = {"electronics": 2}
INFLATION_VARIABLE = "Precios minoristas (IPC nivel general)"
INFLATION_REFERENCE = "var. % mensual"


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "cpi_values"), read_table(spark, base_dir, "cpi_hierarchy")


# ---------------------------------------------------------------- lake load

def cpi_lake_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load raw price rows into the lake panel.

    One effective value per (period, area, subdivision): latest release,
    then latest load, then the largest value.  Rows of unknown subdivisions
    are written to a quarantine table instead of the panel.  Both writes are
    new versions of deterministic content, so a rerun after a stop leaves
    equal tables.
    """
    raw, hierarchy = _inputs(spark, base_dir)
    write_table(cpi_quarantine(raw, hierarchy), spark, "cpi_quarantine")
    return write_table(cpi_panel(raw, hierarchy), spark, "cpi_lake_panel")


# ---------------------------------------------------------------- change history

def headline_panel(panel: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Headline rows only (the 13 categories), so parents and children are
    never summed."""
    heads = F.broadcast(hierarchy.where(F.col("is_headline")).select("subdivision_id"))
    return panel.join(heads, "subdivision_id", "left_semi")


def cpi_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly, yearly and year-to-date change of every headline category and
    area, floored to one decimal as in the published history."""
    raw, hierarchy = _inputs(spark, base_dir)
    heads = headline_panel(cpi_panel(raw, hierarchy), hierarchy)
    ch = period_changes(heads, ["area_id", "category_id"], "period", "value")
    return ch.select("area_id", "category_id", "period", "value",
                     *[cut_decimals(b + "_pct", 1, "floor").alias(b + "_pct")
                       for b in ("mom", "yoy", "ytd")])


# ---------------------------------------------------------------- bulletin

def _latest_valued(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows at each key's latest period with a non-null value."""
    w = Window.partitionBy(*keys)
    last = F.max(F.when(F.col("value").isNotNull(), F.col("period"))).over(w)
    return df.withColumn("__last", last).where(F.col("period") == F.col("__last")).drop("__last")


def bulletin_from_panel(panel: DataFrame) -> DataFrame:
    """Latest general-level changes for the nation and each region."""
    gl = general_level(panel, [1, *REGION_AREAS])
    ch = period_changes(gl, ["area_id", "subdivision_id"], "period", "value")
    latest = _latest_valued(ch, ["area_id", "subdivision_id"])
    return latest.select("area_id", "period", "value",
                         *[cut_decimals(b + "_pct", 1, "trunc").alias(b + "_pct")
                           for b in ("mom", "yoy", "ytd")])


def cpi_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest general-level price changes for the nation and each region,
    cut toward zero to one decimal as printed."""
    raw, hierarchy = _inputs(spark, base_dir)
    return bulletin_from_panel(cpi_panel(raw, hierarchy))


def cpi_category_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the twelve headline categories of each area by monthly, yearly and
    year-to-date change, side by side; row k holds the kth of each ranking."""
    raw, hierarchy = _inputs(spark, base_dir)
    panel = cpi_panel(raw, hierarchy).where(F.col("area_id").isin([1, *REGION_AREAS]))
    heads = headline_panel(panel, hierarchy)
    ch = period_changes(heads, ["area_id", "subdivision_id"], "period", "value")
    w = Window.partitionBy("area_id")
    bulletin_period = F.max(F.when((F.col("subdivision_id") == 1) & F.col("value").isNotNull(),
                                   F.col("period"))).over(w)
    names = F.broadcast(hierarchy.select("subdivision_id", "name"))
    at = (ch.withColumn("__bp", bulletin_period)
          .where((F.col("period") == F.col("__bp")) & F.col("category_id").between(2, 13))
          .join(names, "subdivision_id"))
    parts = []
    for b in ("mom", "yoy", "ytd"):
        rw = Window.partitionBy("area_id").orderBy(F.col(b + "_pct").desc_nulls_last(),
                                                   F.col("name").asc())
        parts.append(at.select("area_id", F.row_number().over(rw).alias("rank"),
                               F.col("name").alias(b + "_category"),
                               cut_decimals(b + "_pct", 1, "trunc").alias(b + "_pct")))
    out = parts[0].join(parts[1], ["area_id", "rank"], "full").join(parts[2], ["area_id", "rank"],
                                                                    "full")
    return out.select("area_id", F.col("rank").cast("int").alias("rank"), "mom_category",
                      "mom_pct", "yoy_category", "yoy_pct", "ytd_category", "ytd_pct")


# ---------------------------------------------------------------- national index

def weighted_index(panel: DataFrame, weights: dict[int, float], keys: list[str],
                   normalize: bool = False) -> DataFrame:
    """Sum of weight x member index per key; null unless every member has a
    non-null value.  ``normalize`` divides by the weight total."""
    spark = panel.sparkSession
    total = sum(weights.values())
    w = spark.createDataFrame([(int(a), float(x / total if normalize else x))
                               for a, x in weights.items()], "area_id bigint, weight double")
    j = panel.join(F.broadcast(w), "area_id")
    agg = j.groupBy(*keys).agg(F.sum(F.col("value") * F.col("weight")).alias("__s"),
                               F.count("value").alias("__n"))
    return agg.select(*keys, F.when(F.col("__n") == len(weights), F.col("__s")).alias("value"))


def cpi_national_weighted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """National index of each headline category as the weighted sum of the six
    regional indices with the published fixed weights (not normalised)."""
    raw, hierarchy = _inputs(spark, base_dir)
    panel = headline_panel(cpi_panel(raw, hierarchy).where(F.col("area_id").isin(REGION_AREAS)),
                           hierarchy)
    return weighted_index(panel, REGION_WEIGHTS, ["period", "subdivision_id"])


# ---------------------------------------------------------------- wide publication

def cpi_regions_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """General price level with one column per area 1 to 7, one row per month."""
    raw, hierarchy = _inputs(spark, base_dir)
    gl = general_level(cpi_panel(raw, hierarchy), list(range(1, 8)))
    wide = gl.groupBy("period").pivot("area_id", list(range(1, 8))).agg(F.first("value"))
    return wide.select("period", *[F.col(str(a)).cast("double").alias(f"area_{a}")
                                   for a in range(1, 8)])


# ---------------------------------------------------------------- compounding

def cpi_compounded_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative change of every area and subdivision series, compounded from
    its calendar month-on-month changes since the series begins."""
    raw, hierarchy = _inputs(spark, base_dir)
    ch = period_changes(cpi_panel(raw, hierarchy), ["area_id", "subdivision_id"], "period",
                        "value", bases=("mom",))
    out = compound_rates(ch, ["area_id", "subdivision_id"], "period", "mom_pct")
    return out.select("area_id", "subdivision_id", "period", "mom_pct", "compounded_pct")


# ---------------------------------------------------------------- profiles and revisions

def cpi_series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile each raw price series to gate loads: rows, months, gaps, nulls."""
    raw = read_table(spark, base_dir, "cpi_values")
    agg = raw.groupBy("area_id", "subdivision_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("period").alias("distinct_periods"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("null_rows"))
    span = month_index("last_period") - month_index("first_period") + 1
    return agg.select("area_id", "subdivision_id", F.col("row_count").cast("bigint"),
                      F.col("distinct_periods").cast("bigint"), "first_period", "last_period",
                      (span - F.col("distinct_periods")).cast("bigint").alias("missing_months"),
                      F.col("null_rows").cast("bigint"))


def cpi_release_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index values that a later publication changed, with the first and last
    published value of each key."""
    raw = read_table(spark, base_dir, "cpi_values")
    key = ["period", "area_id", "subdivision_id"]
    per_release = raw.groupBy(*key, "release_date").agg(
        F.max(F.struct("loaded_at", "value")).alias("r"))
    per_release = per_release.select(*key, "release_date", F.col("r.value").alias("value"))
    agg = per_release.groupBy(*key).agg(
        F.min(F.struct("release_date", "value")).alias("first"),
        F.max(F.struct("release_date", "value")).alias("last"),
        F.count(F.lit(1)).alias("releases"))
    return agg.where(F.col("releases") >= 2).select(
        *key, F.col("first.release_date").alias("first_release"),
        F.col("first.value").alias("first_value"),
        F.col("last.release_date").alias("last_release"),
        F.col("last.value").alias("last_value"), F.col("releases").cast("bigint"),
        (~F.col("first.value").eqNullSafe(F.col("last.value"))).alias("changed"))


# ---------------------------------------------------------------- upsert

UPSERT_CUTOFF = "2024-01-01T00:00:00Z"


def cpi_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the price rows loaded since 2024 into the panel loaded before.

    Matched keys take the batch's value and release date, new keys are
    inserted, others stay; the merged panel is written and the counts of
    inserted and updated keys are written next to it.
    """
    earlier = F.col("loaded_at") < F.lit(UPSERT_CUTOFF).cast("timestamp")
    raw, hierarchy = _inputs(spark, base_dir)
    known = raw.join(F.broadcast(hierarchy.select("subdivision_id")), "subdivision_id", "left_semi")
    sides = latest_sides(known, CPI_KEY, ["release_date", "loaded_at", "value"], ["region_id"], earlier, ~earlier)
    out = write_table(upsert(sides, ["value", "release_date"]), spark, "cpi_upsert_panel")
    write_table(out.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("status").isin("inserted", "updated")), spark, "cpi_upsert_report")
    return out


# ---------------------------------------------------------------- extrapolation

EXTRAPOLATION_CUTOFF = "2023-12-01"


def area_cpi_extrapolate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate each sub-regional general level after the cutoff from its
    parent region, scaled by the ratio of the last six common months."""
    raw, hierarchy = _inputs(spark, base_dir)
    gl = general_level(cpi_panel(raw, hierarchy))
    parents = gl.where(F.col("area_id") > 7).groupBy("area_id") \
        .agg(F.min("region_id").cast("bigint").alias("driver_key"))
    target = (gl.where(F.col("area_id") > 7).select("area_id", "period",
                                                     F.col("value").alias("target_value"))
              .join(parents, "area_id"))
    driver = gl.select(F.col("area_id").alias("driver_key"), "period",
                       F.col("value").alias("driver_value"))
    return ratio_extrapolate(target, driver, ["area_id"], "period", EXTRAPOLATION_CUTOFF, 6)


# ---------------------------------------------------------------- deflators

def basket_frame(region_periods: DataFrame) -> DataFrame:
    """Expand (region_id, period) rows into one row per basket component with
    the area its index is taken from."""
    comps = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(s).alias("subdivision_id"),
                               F.lit(FIXED_AREA_MEASURES.get(m)).cast("bigint").alias("fixed_area"))
                      for m, subs in RETAIL_BASKET for s in subs])
    return (region_periods.select("region_id", "period", F.explode(comps).alias("c"))
            .select("region_id", "period", "c.measure", "c.subdivision_id",
                    F.coalesce(F.col("c.fixed_area"), F.col("region_id").cast("bigint"))
                    .alias("area_id")))


def deflators_from_panel(panel: DataFrame, region_periods: DataFrame | None = None) -> DataFrame:
    """Deflator per region, month and retail measure: the plain mean of the
    basket's subdivision indices, null if any component is missing or null.

    ``region_periods`` names the regions and months to cover, by default those
    of the regional price series."""
    if region_periods is None:
        region_periods = (panel.where(F.col("area_id").isin(REGION_AREAS))
                          .select(F.col("area_id").cast("int").alias("region_id"), "period")
                          .distinct())
    comps = basket_frame(region_periods)
    vals = panel.select("area_id", "subdivision_id", "period", "value")
    j = comps.join(vals, ["area_id", "subdivision_id", "period"], "left")
    agg = j.groupBy("region_id", "period", "measure").agg(
        F.avg("value").alias("__avg"), F.count("value").alias("__n"),
        F.count(F.lit(1)).alias("__k"))
    return agg.select("region_id", "period", "measure",
                      F.when(F.col("__n") == F.col("__k"), F.col("__avg")).alias("deflator"))


def retail_deflators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price deflator per region, month and retail measure from the basket."""
    raw, hierarchy = _inputs(spark, base_dir)
    return deflators_from_panel(cpi_panel(raw, hierarchy))


def cpi_named_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices with region, category, division and subdivision names, published
    as the temporary view ``cpi_named``.  Headline rows have no division."""
    raw, hierarchy = _inputs(spark, base_dir)
    name = F.col("name")
    regions = read_table(spark, base_dir, "geo").select("region_id", F.col("region_name").alias("region")).distinct()
    categories = hierarchy.where("is_headline").groupBy("category_id").agg(F.min_by(name, "subdivision_id").alias("category"))
    divisions = hierarchy.where("division_id is not null").groupBy("division_id") \
        .agg(F.min_by(name, "subdivision_id").alias("division"))
    subdivisions = hierarchy.select("subdivision_id", name.alias("subdivision"))
    out = (cpi_panel(raw, hierarchy).join(F.broadcast(regions), "region_id")
           .join(F.broadcast(categories), "category_id", "left").join(F.broadcast(divisions), "division_id", "left")
           .join(F.broadcast(subdivisions), "subdivision_id")
           .select("period", "area_id", "subdivision_id", "region", "category", "division", "subdivision", "value"))
    out.createOrReplaceTempView("cpi_named")
    return out


# ---------------------------------------------------------------- comparison

def forecast_inflation_path(forecasts_first: DataFrame) -> DataFrame:
    """Monthly forecast rate per period from the nearest-horizon rows; a
    later vintage wins a shared period."""
    rows = forecasts_first.where((F.col("variable") == INFLATION_VARIABLE)
                                 & (F.col("reference") == INFLATION_REFERENCE)
                                 & F.col("period").isNotNull())
    return rows.groupBy("period").agg(F.max(F.struct("vintage", "median")).alias("v")) \
        .select("period", F.col("v.median").alias("rate_pct"))


def inflation_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """National, regional and forecast monthly inflation on one calendar, each
    compounded from the forecast series' first month (2017-01 at the
    earliest) to the last national month with a value."""
    from statpanel.plans.forecasts import first_per_vintage

    raw, hierarchy = _inputs(spark, base_dir)
    gl = general_level(cpi_panel(raw, hierarchy), list(range(1, 8)))
    mom = period_changes(gl, ["area_id"], "period", "value", bases=("mom",))
    areas = mom.select(F.concat(F.lit("area_"), F.col("area_id").cast("string")).alias("series"),
                       "period", F.col("mom_pct").alias("rate_pct"))
    fc = forecast_inflation_path(first_per_vintage(read_table(spark, base_dir, "forecast_rows")))
    rates = areas.unionByName(fc.select(F.lit("forecast").alias("series"), "period", "rate_pct"))
    national = gl.where((F.col("area_id") == 1) & F.col("value").isNotNull())
    bounds = (fc.select(F.col("period").alias("fp"), F.lit(None).cast("date").alias("np"))
              .unionByName(national.select(F.lit(None).cast("date").alias("fp"),
                                           F.col("period").alias("np")))
              .agg(F.min("fp").alias("start"), F.max("np").alias("end")))
    names = F.array(*[F.lit(f"area_{a}") for a in range(1, 8)], F.lit("forecast"))
    spine = (bounds.select(F.greatest(F.col("start"), F.lit("2017-01-01").cast("date")).alias("s"),
                           "start", "end", F.explode(names).alias("series"))
             .where(F.col("start").isNotNull() & (F.col("s") <= F.col("end")))
             .select("series", F.explode(F.sequence("s", "end", F.expr("INTERVAL 1 MONTH")))
                     .alias("period")))
    path = spine.join(rates, ["series", "period"], "left")
    return compound_rates(path, ["series"], "period", "rate_pct") \
        .select("series", "period", "rate_pct", "compounded_pct")
