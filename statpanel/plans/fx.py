"""Exchange-rate quotes: current-quote table, incremental loads, daily
changes, the 30-day bulletin, trend labels, JSON export and the as-of
match to the national price level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.formatting import cut_decimals, trend_label, trend_word
from statpanel.operators.loads import append_after_max, latest_sides, replace_keys, side_rows
from statpanel.operators.ranges import asof_match
from statpanel.operators.series import previous_observation
from statpanel.parts import merge_parts, read_parts
from statpanel.plans.lake import (FX_COLUMNS, FX_KEY, current_quotes, general_level,
                                  read_cpi_panel, read_current_quotes)
from statpanel.sinks import append_rows, new_version, write_json_records, write_table
from statpanel.sources.tables import read_table

BULLETIN_AS_OF = "2024-06-28"
TRAILING_DAYS = 30
# Quotes scraped before this instant form the stored table of the incremental loads.
TARGET_SCRAPED_BEFORE = "2024-01-01T00:00:00Z"
QUOTE_OUT = ["series", "source", "day", "buy", "sell"]


def _stored_filter():
    return F.col("scraped_at") < F.lit(TARGET_SCRAPED_BEFORE).cast("timestamp")


def _quote_sides(spark: SparkSession, base_dir: str, batch: Column | None = None) -> DataFrame:
    return latest_sides(read_table(spark, base_dir, "fx_quotes"), FX_KEY, ["scraped_at", "sell", "buy"], [],
                        _stored_filter(), batch)


def replace_days(stored: DataFrame | None, scraped: DataFrame) -> DataFrame:
    """Delete the stored quotes of every (series, house, day) that was scraped again, then insert the new ones."""
    quotes = current_quotes(scraped)
    return quotes if stored is None else replace_keys(stored.select(*FX_COLUMNS), quotes, FX_KEY)


def fx_quote_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current quote per series, quoting house and day.

    The quotes scraped until 2023 fill the table; those scraped since replace
    the stored quotes of their days, and only the months of these days are rewritten.
    """
    raw = read_table(spark, base_dir, "fx_quotes")
    first = F.coalesce(_stored_filter(), F.lit(True))
    table = new_version(spark, "fx_current_quotes")
    for load, batch in enumerate((raw.where(first), raw.where(~first))):
        merge_parts(spark, table, batch, F.date_format("day", "yyyy-MM"), replace_days, load)
    return read_parts(spark, table, "series string, source string, day date, buy double, sell double, scraped_at timestamp")


def fx_new_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes scraped since 2024 whose (series, house, day) is not stored yet."""
    sides = _quote_sides(spark, base_dir, ~_stored_filter())
    return side_rows(sides.where(F.col("stored").isNull()), "batch").select(*QUOTE_OUT)


def fx_append_after_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append only days later than the latest stored day of each series and
    house; late scrapes of older days are not appended."""
    sides = write_table(_quote_sides(spark, base_dir), spark, "fx_quote_load")
    rows = append_after_max(sides, ["series", "source"], "day").select(*QUOTE_OUT)
    table = new_version(spark, "fx_quote_table")
    append_rows(table, side_rows(sides, "stored").select(*QUOTE_OUT))
    append_rows(table, rows)
    return rows


def trailing_window(quotes: DataFrame, as_of: str, days: int) -> DataFrame:
    end = F.lit(as_of).cast("date")
    return quotes.where(F.col("day").between(F.date_sub(end, days), end))


def fx_trailing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current quotes of the 30 days up to the reporting date, both ends included."""
    return trailing_window(read_current_quotes(spark, base_dir), BULLETIN_AS_OF,
                           TRAILING_DAYS).select(*QUOTE_OUT)


def daily_changes(quotes: DataFrame) -> DataFrame:
    prev = previous_observation(quotes, ["series", "source"], "day", "sell")
    change = F.when(F.col("previous_sell") != 0,
                    (F.col("sell") / F.col("previous_sell") - 1.0) * 100.0)
    return prev.select("series", "source", "day", "sell", "previous_day", "previous_sell",
                       change.alias("change_pct"))


def fx_daily_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of every quote on the previous observed day of the same series and house."""
    return daily_changes(read_current_quotes(spark, base_dir))


def fx_trend_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printable trend marker with a signed percent for every daily change."""
    ch = daily_changes(read_current_quotes(spark, base_dir))
    return ch.select("series", "source", "day", "change_pct",
                     trend_label("change_pct").alias("label"))


def fx_cut_decimals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily changes cut to 1 and 3 decimals toward zero and to 1 decimal downward."""
    ch = daily_changes(read_current_quotes(spark, base_dir)).where(F.col("change_pct").isNotNull())
    return ch.select("series", "source", "day", "change_pct",
                     cut_decimals("change_pct", 1, "trunc").alias("trunc1"),
                     cut_decimals("change_pct", 3, "trunc").alias("trunc3"),
                     cut_decimals("change_pct", 1, "floor").alias("floor1"))


def bulletin(quotes: DataFrame, as_of: str = BULLETIN_AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Latest quote per series and house over the trailing window, its change
    on the previous observation in the window, and a trend word."""
    win = trailing_window(quotes.where(F.col("sell").isNotNull()), as_of, days)
    w = Window.partitionBy("series", "source").orderBy(F.col("day").desc())
    ranked = win.withColumn("__rn", F.row_number().over(w))
    agg = ranked.groupBy("series", "source").agg(
        F.max(F.when(F.col("__rn") == 1, F.col("day"))).alias("last_day"),
        F.max(F.when(F.col("__rn") == 1, F.col("sell"))).alias("sell"),
        F.max(F.when(F.col("__rn") == 2, F.col("sell"))).alias("previous_sell"),
        F.count(F.lit(1)).alias("observations"))
    change = F.when(F.col("previous_sell") != 0,
                    (F.col("sell") / F.col("previous_sell") - 1.0) * 100.0)
    return agg.withColumn("change_pct", change).select(
        "series", "source", "last_day", "sell", "previous_sell", "change_pct",
        trend_word("change_pct").alias("trend"), F.col("observations").cast("bigint"))


def fx_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchange-rate bulletin over the last 30 days."""
    return bulletin(read_current_quotes(spark, base_dir))


def fx_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exchange-rate bulletin as JSON records (null members left out),
    written as JSON-lines files for the public data endpoint."""
    b = bulletin(read_current_quotes(spark, base_dir))
    doc = F.to_json(F.struct("series", "source", F.date_format("last_day", "yyyy-MM-dd")
                             .alias("last_day"), "sell", "change_pct", "trend"))
    out = b.select("series", "source", doc.alias("json"))
    write_json_records(out, spark, "fx_bulletin_json")
    return out


def fx_asof_cpi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Official quotes with the national general price level of the nearest
    month (ties to the earlier month) and the sell rate at constant prices."""
    left = read_current_quotes(spark, base_dir).where(F.col("series") == "oficial") \
        .select("source", "day", "sell")
    right = general_level(read_cpi_panel(spark, base_dir), [1]) \
        .where(F.col("value").isNotNull()) \
        .select(F.col("period").alias("cpi_period"), F.col("value").alias("cpi"))
    j = asof_match(left, right, "day", "cpi_period")
    real = F.when(F.col("cpi") != 0, F.col("sell") / (F.col("cpi") / 100.0))
    return j.select("source", "day", "sell", "cpi_period",
                    F.datediff("day", "cpi_period").cast("int").alias("distance_days"), "cpi",
                    real.alias("real_sell"))


# Exchange-rate series of the daily gap table, the official rate first.
GAP_SERIES = ["oficial", "mayorista", "blue", "mep", "ccl"]


def fx_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gap of the parallel and market rates to the official rate.

    Per day and series the rate is the mean sell over the quoting houses with
    a sell; ``<series>_gap_pct`` = 100 x (rate / official - 1), null when
    either is missing or the official rate is 0.  One row per day with any
    quote.
    """
    quotes = read_current_quotes(spark, base_dir).where(F.col("series").isin(GAP_SERIES))
    wide = quotes.groupBy("day").pivot("series", GAP_SERIES).agg(F.avg("sell"))
    official = F.col("oficial")
    gaps = {f"{s}_gap_pct": F.when(official != 0, (F.col(s) / official - 1.0) * 100.0)
            for s in GAP_SERIES[1:]}
    return wide.withColumns(gaps).select("day", *GAP_SERIES, *gaps)
