"""Session helpers: a tuned SparkSession and the shared storage folder.

Tables written by the jobs (lake panels, marts, quarantines, exports) live
under the folder named by ``spark.statpanel.lake.dir`` when set, otherwise
under ``<spark.checkpoint.dir>/statpanel``.  On a cluster that setting points
at shared storage, so every executor and a restarted driver see the same
files.  A checkpoint folder is only created when the session has none, as in
tests.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.statpanel.lake.dir"


def build_session(master: str | None = None, app: str = "statpanel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured for the indicator jobs.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at
    run time; the UI is off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one is set up only when none exists."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = warehouse.rstrip("/") + "/_statpanel_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write."""
    explicit = spark.conf.get(LAKE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/statpanel"


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the written table ``name`` under the lake folder."""
    return f"{lake_dir(spark)}/{name}"


def run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder for one run's state (stream checkpoints, staging)."""
    return f"{lake_dir(spark)}/_runs/{prefix}-{uuid.uuid4().hex[:12]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on any file system Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write has committed, in order of their names."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(f.getPath().getParent().toString() for f in found)


def input_state_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder where job ``name`` keeps its state about one input folder."""
    return f"{lake_dir(spark)}/_state/{name}-{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}"


def table_file(base_dir: str, name: str) -> str:
    """Path of one input table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")
