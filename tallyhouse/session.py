"""Session settings the warehouse relies on.

All instants are reported in UTC, so every job pins the session time zone.
Published tables and checkpoints live under shared folders that the cluster
names in its configuration; a local default is only chosen when none is set.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.tallyhouse.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; month labels and day buckets depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the published layers.

    Uses ``spark.tallyhouse.warehouse.dir`` when set, else a ``tallyhouse``
    folder under Spark's own ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return base.rstrip("/") + "/tallyhouse"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; when it is unset, a folder under the
    warehouse root is registered so that iterative jobs can cut lineage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    target = configured or (warehouse_root(spark) + "/_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def checkpointed(df: DataFrame) -> DataFrame:
    """Store a frame in the shared checkpoint folder, so that later steps don't compute it again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def local_session(app: str = "tallyhouse", cores: int | str = "*", **conf: str) -> SparkSession:
    """A local session with the settings the jobs expect, for development runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", os.environ.get("TALLYHOUSE_SHUFFLE_PARTITIONS", "8"))
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
