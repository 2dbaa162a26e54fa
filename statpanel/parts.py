"""Tables that are changed part by part, such as year by year.

A load rewrites only the parts its rows belong to, into a folder of its own,
and then lists where every part of the table lies now
(``<root>/loads/<number>``).  Files that are there are never changed, so an
earlier result stays readable; a load counts once its list is complete, and
repeating it changes nothing.  The number of parts is bounded by the calendar.
Old files are left to the storage's retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.session import committed_folders

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def _loads(spark: SparkSession, root: str) -> dict[int, str]:
    return {int(path.rsplit("/", 1)[-1]): path for path in committed_folders(spark, f"{root}/loads/*")}


def part_folders(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """Where each part lies, as of the last complete load (before ``before``)."""
    loads = {n: path for n, path in _loads(spark, root).items() if before is None or n < before}
    if not loads:
        return {}
    return dict(map(tuple, spark.read.schema("part string, folder string").json(loads[max(loads)]).collect()))


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table as of its last complete load; without any, an empty one."""
    folders = part_folders(spark, root).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_parts(spark: SparkSession, root: str, batch: DataFrame, part: Column, merge: Merge, load: int) -> list[str]:
    """Merge ``batch`` into the table as load number ``load``; returns the parts rewritten.

    ``part`` gives the part of a row, stored or new.  ``merge`` gets the stored
    rows of the batch's parts (None where there are none) and the batch.
    """
    if load in _loads(spark, root):
        return []
    part = F.coalesce(part.cast("string"), F.lit("none"))
    touched = [row[0] for row in batch.select(part).distinct().collect()]
    if not touched:
        return []
    known = part_folders(spark, root, load)
    stored = [known[p] for p in touched if p in known]
    merged = merge(spark.read.parquet(*stored) if stored else None, batch)
    folder = f"{root}/rows/{load:010d}-{uuid.uuid4().hex[:8]}"
    merged.withColumn("part", part).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(folder)
    now = known | {p: f"{folder}/part={p}" for p in touched}
    spark.createDataFrame(sorted(now.items()), "part string, folder string").coalesce(1) \
        .write.mode("overwrite").json(f"{root}/loads/{load:010d}")
    return sorted(touched)
