"""Streaming jobs: each run ingests the files that landed since the last one
and returns the table that the stream keeps current.  Checkpoint and state
belong to the input folder, so a stopped run resumes where it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statpanel.session import input_state_dir
from statpanel.streaming.ingest import ingest_jobs, ingest_prices, ingest_quotes


def fx_quotes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped quotes ingested as a stream into the current-quote table."""
    root = input_state_dir(spark, "fx_quotes_stream", base_dir)
    return ingest_quotes(spark, base_dir, root + "/table", root + "/checkpoint")


def cpi_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price rows ingested as a stream; the bulletin after the last batch."""
    root = input_state_dir(spark, "cpi_ingest_stream", base_dir)
    return ingest_prices(spark, base_dir, root + "/state", root + "/checkpoint")


def jobs_extract_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly jobs extracts ingested as a stream into the year-partitioned lake."""
    root = input_state_dir(spark, "jobs_extract_stream", base_dir)
    return ingest_jobs(spark, base_dir, root + "/state", root + "/checkpoint")
