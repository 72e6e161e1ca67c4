"""Session settings and the shared work folder.

Jobs that must cut lineage or stage a table before an overwrite write into the
shared folder named by ``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "ratehouse", master: str | None = None,
                  shuffle_partitions: int | None = None, work_folder: str | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs assume.

    UTC session time zone (dates in the data are calendar days and timestamps
    are instants), adaptive execution for runtime re-planning and skew joins,
    and no web UI.  ``work_folder`` sets ``spark.checkpoint.dir`` for a new session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if work_folder:
        builder = builder.config(_CHECKPOINT_KEY, work_folder)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared work folder that ``spark.checkpoint.dir`` names."""
    current = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused path under the work folder for one run's output."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the work folder and read it back, so that later steps don't compute it again."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
