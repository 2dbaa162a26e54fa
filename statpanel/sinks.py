"""Writers for lake tables, marts and exports.

Every run writes a new version of its table, ``<lake>/<name>/v<time>-<id>``,
and returns it, so a result stays readable when the job runs again, for the
same input folder or another one.  A version counts once its write has
committed; :func:`current_version` finds the newest.  Old versions are left to
the storage's retention rules.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.operators.loads import fingerprint
from statpanel.session import committed_folders, folder_exists, table_path

LOADED = "rows bigint, digest string, folder string"


def version_under(folder: str) -> str:
    """A new folder under ``folder`` whose name sorts after those of earlier versions."""
    return f"{folder}/v{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def new_version(spark: SparkSession, name: str) -> str:
    """The folder of the next version of table ``name``."""
    return version_under(table_path(spark, name))


def current_version(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest committed version of ``name``, or None."""
    return max(committed_folders(spark, f"{table_path(spark, name)}/v*"), default=None)


def write_table(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and read it back."""
    path = new_version(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reload_if_changed(df: DataFrame, root: str) -> DataFrame:
    """The table kept under ``root``, reloaded from ``df`` only when their content differs.

    Every version's fingerprint is written beside it once its rows are, so the
    stored rows are not read to compare, and an unfinished load doesn't count.
    """
    spark, now = df.sparkSession, fingerprint(df).first()
    newest = max(committed_folders(spark, f"{root}/fingerprints/v*"), default=None)
    known = spark.read.schema(LOADED).json(newest).first() if newest else None
    if known is None or (known["rows"], known["digest"]) != (now["rows"], now["digest"]):
        version = version_under(f"{root}/rows")
        df.write.parquet(version)
        known = spark.createDataFrame([(now["rows"], now["digest"], version)], LOADED).coalesce(1)
        known.write.json(version_under(f"{root}/fingerprints"))
        known = known.first()
    return spark.read.schema(df.schema).parquet(known["folder"])


def append_rows(table: str, df: DataFrame) -> None:
    """Add ``df`` to the table version stored at ``table``."""
    df.write.mode("append").parquet(table)


def write_by_year(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Write ``df`` to ``path`` partitioned by the year of ``date_col``.

    Only the years that ``df`` holds are overwritten; others stay as stored.
    Rows are gathered by year first, so a year is a few files and not one per
    task; large years are split.
    """
    out = df.withColumn("year", F.year(date_col)).hint("rebalance", F.col("year"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path).select(*df.columns)


def write_json_records(df: DataFrame, spark: SparkSession, name: str,
                       json_col: str = "json") -> str:
    """Write one JSON document per row (JSON lines) from a string column."""
    path = new_version(spark, name)
    df.select(json_col).write.text(path)
    return path


def append_new_keys(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose key is not in the table at ``path`` yet.

    Rerunning the same load appends nothing the second time.  The stored
    files are listed before the write starts, so the anti join never sees the
    files being appended.
    """
    fresh = df
    if folder_exists(df.sparkSession, path):
        fresh = df.join(df.sparkSession.read.parquet(path).select(*keys), on=keys, how="left_anti")
    fresh.write.mode("append").parquet(path)
