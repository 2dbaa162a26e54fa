"""Connected components of a link table, as Spark joins over stored rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or its smaller and the node itself) neighbours
    onto the smallest node around it."""
    pairs = links.select("a", "b").union(links.select("b", "a")) if large else \
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = pairs.join(least, "a")
    moved = moved.where("b > a").select("b", "m") if large else \
        moved.select("b", "m").union(least.select("a", "m"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): for every node in ``links`` (a long, b long) the
    smallest node that it reaches.

    Large-star and small-star steps take turns until nothing moves; each round
    is written to the shared folder.  Nodes without a link are left out.
    """
    now = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        now = stored(_star(_star(now, large=True), large=False), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = state
