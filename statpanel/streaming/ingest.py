"""Restartable micro-batch merges into lake tables.

The tables are kept year by year (:mod:`statpanel.parts`): a micro-batch
rewrites only the years it has rows for.  The merge rules are "latest row wins"
aggregates, so the final table does not depend on how rows were split into
batches.  A batch that is delivered again changes nothing, a restarted query
resumes from its checkpoint, and a result that was returned earlier stays
readable.  A table and its checkpoint belong together.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.operators.cleaning import clamp_negative
from statpanel.operators.loads import latest_per_key
from statpanel.parts import Merge, merge_parts, read_parts
from statpanel.plans.cpi import bulletin_from_panel
from statpanel.plans.lake import (CPI_KEY, CPI_PANEL_COLUMNS, FX_COLUMNS, JOBS_COLUMNS, JOBS_KEY, clean_sector,
                                  current_quotes)
from statpanel.session import committed_folders
from statpanel.sinks import version_under
from statpanel.sources.tables import read_stream, read_table


def run_merge_stream(spark: SparkSession, source: DataFrame, merge: Merge, part: Column, root: str, checkpoint: str,
                     after_batch: Callable[[], None] | None = None, stop_after: int | None = None) -> None:
    """Run ``source`` to the end of the data available now, merging every
    micro-batch into the table at ``root``.

    ``stop_after`` stops the query after that many batches, as an interruption would.
    """
    state = {"batches": 0, "running": 0}

    def body(batch: DataFrame, epoch: int) -> None:
        merge_parts(spark, root, batch, part, merge, epoch)
        if after_batch is not None:
            after_batch()

    def apply(batch: DataFrame, epoch: int) -> None:
        # Spark calls made inside the callback would run nested on the stream
        # thread's stack; a worker thread gets its own JVM thread and stack.
        state["running"] += 1
        try:
            with ThreadPoolExecutor(max_workers=1) as pool:
                pool.submit(body, batch, epoch).result()
            state["batches"] += 1
        finally:
            state["running"] -= 1

    query = (source.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if stop_after is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream stopped with an error: {query.exception()}")
    else:
        while query.isActive and state["batches"] < stop_after:
            query.awaitTermination(0.5)
        query.stop()
        # The batch function runs in this process: let an interrupted batch
        # finish before a restart may touch the same table.
        while state["running"]:
            time.sleep(0.1)


# ---------------------------------------------------------------- merge rules

def merge_quotes(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Quote table merge: per (series, house, day) the latest scrape wins."""
    rows = batch.select(*FX_COLUMNS)
    if prev is not None:
        rows = prev.select(*FX_COLUMNS).unionByName(rows)
    return current_quotes(rows)


PRICE_STATE = """period date, area_id long, subdivision_id int, release_date date, loaded_at timestamp, value double,
    region_id int, category_id int, division_id int"""


def merge_prices(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Price lake merge: latest release, then latest load, then largest value."""
    rows = batch if prev is None else prev.select(*batch.columns).unionByName(batch)
    return latest_per_key(rows, CPI_KEY, ["release_date", "loaded_at", "value"], ["region_id", "category_id", "division_id"])


# Values as sent decide which line counts; the table shows them without suppression codes.
JOBS_STATE = """period date, department_id long, sector_code string, source_file string, sent_jobs long, sent_wage double,
    province_id int, jobs long, mean_wage double"""


def merge_jobs(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Jobs lake merge: latest file, then largest jobs, then largest wage, all as sent."""
    rows = batch.withColumn("sector_code", clean_sector(F.col("sector_code"))).select(
        *JOBS_KEY, "source_file", F.col("jobs").alias("sent_jobs"), F.col("mean_wage").alias("sent_wage"), "province_id")
    if prev is not None:
        rows = prev.select(*rows.columns).unionByName(rows)
    return latest_per_key(rows, JOBS_KEY, ["source_file", "sent_jobs", "sent_wage"], ["province_id"]).withColumns(
        {"jobs": clamp_negative("sent_jobs"), "mean_wage": clamp_negative("sent_wage")})


# ---------------------------------------------------------------- jobs

def ingest_quotes(spark: SparkSession, base_dir: str, root: str, checkpoint: str,
                  stop_after: int | None = None, max_files: int | None = None) -> DataFrame:
    """Stream scraped quotes into the current-quote table."""
    source = read_stream(spark, base_dir, "fx_quotes", max_files)
    run_merge_stream(spark, source, merge_quotes, F.year("day"), root, checkpoint, stop_after=stop_after)
    return read_parts(spark, root, "series string, source string, day date, buy double, sell double, scraped_at timestamp")


def price_panel(spark: SparkSession, root: str) -> DataFrame:
    """The price lake panel as the stream has left it."""
    return read_parts(spark, root, PRICE_STATE).select(*CPI_PANEL_COLUMNS)


def ingest_prices(spark: SparkSession, base_dir: str, root: str, checkpoint: str,
                  stop_after: int | None = None, max_files: int | None = None) -> DataFrame:
    """Stream price rows into the lake panel and refresh the bulletin after
    every batch; returns the bulletin over everything ingested."""
    hierarchy = read_table(spark, base_dir, "cpi_hierarchy")
    heads = F.broadcast(hierarchy.select("subdivision_id", "category_id", "division_id"))

    def refresh() -> None:
        bulletin_from_panel(price_panel(spark, root)).write.parquet(version_under(root + "_bulletin"))

    source = read_stream(spark, base_dir, "cpi_values", max_files).join(heads, "subdivision_id")
    run_merge_stream(spark, source, merge_prices, F.year("period"), root, checkpoint, refresh, stop_after)
    published = committed_folders(spark, root + "_bulletin/v*")
    return spark.read.parquet(published[-1]) if published else bulletin_from_panel(price_panel(spark, root))


def ingest_jobs(spark: SparkSession, base_dir: str, root: str, checkpoint: str,
                stop_after: int | None = None, max_files: int | None = None) -> DataFrame:
    """Stream monthly extract lines into the jobs lake table."""
    source = read_stream(spark, base_dir, "dept_jobs", max_files)
    run_merge_stream(spark, source, merge_jobs, F.year("period"), root, checkpoint, stop_after=stop_after)
    return read_parts(spark, root, JOBS_STATE).select(*JOBS_COLUMNS)
