"""Shared storage for intermediate results and the placement of rows in one global order."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpointed(frame: DataFrame) -> DataFrame:
    """Store a frame in the session's checkpoint folder and cut its lineage, so that lost executors don't cost a recomputation.

    Only where spark.checkpoint.dir is unset, a folder below the warehouse is used.
    """
    spark = frame.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(shared or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return frame.checkpoint()


def small_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A frame of a few rows that the driver holds, as one literal."""
    content = F.from_json(F.lit(json.dumps(rows)), T.ArrayType(T.StructType.fromDDL(schema)))
    return spark.range(1).select(F.inline(content))


def default_parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_position(frame: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Add each row's place (from 0, without gaps) in the order of the given columns.

    Rows are range-partitioned, so equal leading keys may spread over tasks. Only
    the partitions' row counts are brought together, one row for each partition.
    The columns must order all rows apart from equal ones.
    """
    spark = frame.sparkSession
    local = F.monotonically_increasing_id()
    placed = checkpointed(
        frame.repartitionByRange(default_parallelism(spark), *order)
        .sortWithinPartitions(*order)
        .select("*", F.shiftright(local, 33).alias("_part"), local.bitwiseAND((1 << 33) - 1).alias("_row"))
    )
    before, starts = 0, []
    for part, rows in sorted(placed.groupBy("_part").count().collect()):
        starts.append({"_part": part, "_before": before})
        before += rows
    offsets = F.broadcast(small_frame(spark, starts, "_part long, _before long"))
    return placed.join(offsets, "_part").select(*(placed[c] for c in frame.columns), (F.col("_before") + F.col("_row")).alias(name))


COMMON_SHARE = 0.001


def with_total(frame: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the sum of value over all rows with an equal key, nulls counting as equal.

    Keys with over COMMON_SHARE of the rows, a thousand at most, are looked up in a
    broadcast table, so no task gets all rows of such a key. The others are joined by key.
    """
    stored = checkpointed(frame)
    totals = checkpointed(stored.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("_rows")))
    rows = totals.agg(F.sum("_rows")).first()[0] or 0
    common = F.broadcast(totals.filter(F.col("_rows") > rows * COMMON_SHARE))
    match = F.col(key).eqNullSafe(F.col("_key"))
    frequent = stored.join(common, match)
    rare = stored.join(common, match, "left_anti").join(totals, match)
    return frequent.unionByName(rare).drop("_key", "_rows")
