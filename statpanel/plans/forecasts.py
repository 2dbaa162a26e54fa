"""Market forecaster survey: nearest-horizon forecasts per vintage, the
one-month extension from the latest survey, and the expectations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.operators.series import first_per_key, month_index, period_changes
from statpanel.plans.lake import general_level, read_cpi_panel
from statpanel.sinks import write_table
from statpanel.sources.tables import read_table

FIRST_COLUMNS = ["variable", "reference", "vintage", "file_row", "period", "period_label",
                 "median"]
EXTENDED_COLUMNS = ["variable", "reference", "vintage", "is_extension", "file_row", "period",
                    "median"]
# Series of the expectations table: (output column, variable, unit reference).
EXPECTATION_SERIES = [
    ("inflation_median", "Precios minoristas (IPC nivel general)", "var. % mensual"),
    ("fx_median", "Tipo de cambio nominal", "$/US$"),
]


def first_per_vintage(rows: DataFrame) -> DataFrame:
    """For every (trimmed variable, reference, vintage) the row with the
    smallest file row, i.e. the nearest forecast horizon of that survey."""
    clean = rows.withColumn("variable", F.trim("variable"))
    return first_per_key(clean.select(*FIRST_COLUMNS), ["variable", "reference", "vintage"],
                         ["file_row"]).select(*FIRST_COLUMNS)


def forecast_first_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-horizon forecast of every survey vintage and variable."""
    return first_per_vintage(read_table(spark, base_dir, "forecast_rows"))


def extend_with_latest(rows: DataFrame) -> DataFrame:
    """First rows of every vintage plus, per (variable, reference), the latest
    vintage's second row dated one month after that vintage's first row."""
    clean = rows.withColumn("variable", F.trim("variable"))
    key = ["variable", "reference"]
    firsts = first_per_vintage(rows)
    latest = clean.groupBy(*key).agg(F.max("vintage").alias("vintage"))
    latest_rows = clean.join(latest, [*key, "vintage"], "left_semi")
    head = latest_rows.groupBy(*key, "vintage").agg(
        F.min(F.struct("file_row", "period")).alias("h"))
    second = (latest_rows.join(head, [*key, "vintage"])
              .where(F.col("file_row") > F.col("h.file_row"))
              .groupBy(*key, "vintage")
              .agg(F.min(F.struct("file_row", "median")).alias("s"), F.first("h").alias("h")))
    ext = second.select(*key, "vintage", F.lit(True).alias("is_extension"),
                        F.col("s.file_row").alias("file_row"),
                        F.add_months(F.col("h.period"), 1).alias("period"),
                        F.col("s.median").alias("median"))
    base = firsts.select(*key, "vintage", F.lit(False).alias("is_extension"), "file_row",
                         "period", "median")
    return base.unionByName(ext).select(*EXTENDED_COLUMNS)


def forecast_extended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-horizon forecasts extended by the latest survey's next month."""
    return extend_with_latest(read_table(spark, base_dir, "forecast_rows"))


def expectations(extended: DataFrame) -> DataFrame:
    """Median per period of each expectation series, from the latest vintage
    that forecasts that period."""
    parts = []
    for name, variable, reference in EXPECTATION_SERIES:
        s = extended.where((F.col("variable") == variable) & (F.col("reference") == reference)
                           & F.col("period").isNotNull())
        parts.append(s.select("period", F.lit(name).alias("series"),
                              F.struct("vintage", "is_extension", "file_row",
                                       "median").alias("o")))
    allrows = parts[0].unionByName(parts[1])
    wide = allrows.groupBy("period").pivot("series", [n for n, _, _ in EXPECTATION_SERIES]) \
        .agg(F.max("o").alias("o"))
    return wide.select("period", *[F.col(f"{n}.median").alias(n)
                                   for n, _, _ in EXPECTATION_SERIES])


def market_expectations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median inflation and exchange-rate expectations per month; the table is
    rewritten on every run."""
    out = expectations(extend_with_latest(read_table(spark, base_dir, "forecast_rows")))
    return write_table(out, spark, "market_expectations")


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the surveyed monthly inflation forecasts were from published
    inflation, by the number of months ahead they were made."""
    _, variable, reference = EXPECTATION_SERIES[0]
    forecasts = read_table(spark, base_dir, "forecast_rows").where(
        (F.trim("variable") == variable) & (F.col("reference") == reference) & F.col("median").isNotNull())
    national = general_level(read_cpi_panel(spark, base_dir), [1]).select("area_id", "period", "value")
    published = period_changes(national, ["area_id"], "period", "value", bases=("mom",)).where("mom_pct is not null")
    errors = forecasts.join(published.select("period", "mom_pct"), "period").select(
        (month_index("period") - month_index("vintage")).alias("horizon"), (F.col("median") - F.col("mom_pct")).alias("error"))
    return errors.groupBy("horizon").agg(
        F.count("*").alias("forecasts"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("root_mean_square_error"))
