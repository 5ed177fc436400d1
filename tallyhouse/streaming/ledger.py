"""Durable per-stream tables and the digest ledger that makes micro-batches idempotent.

Each stream keeps its tables under ``<warehouse>/streams/<job>/<landing key>/``
next to its checkpoint.  Each micro-batch stores its rows in a folder of its
own, or a new version of keyed state, and reads only what earlier batches
stored.  A batch that is replayed after a stop therefore sees the same input
and replaces its own output.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import use_utc, warehouse_root
from tallyhouse.sources.landed import item_digest


class StreamTables:
    """Tables and checkpoint of one stream job over one landing folder."""

    def __init__(self, spark: SparkSession, job: str, landing: str):
        self.spark = use_utc(spark)
        key = hashlib.sha1(landing.rstrip("/").encode()).hexdigest()[:12]
        self.base = f"{warehouse_root(spark)}/streams/{job}/{key}"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _stored(self, name: str) -> DataFrame | None:
        """All batches of a table, or None when nothing was stored yet."""
        try:
            return self.spark.read.option("basePath", self.path(name)).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def read(self, name: str, schema, before: int | None = None) -> DataFrame:
        """An appended table, or only what batches before the given one stored; empty when there is nothing."""
        stored = self._stored(name)
        if stored is None:
            return self.spark.createDataFrame([], schema)
        if before is not None:
            stored = stored.where(F.col("batch") < before)
        return stored.drop("batch")

    def stored_by(self, name: str, batch_id: int) -> DataFrame:
        """The rows that one batch stored."""
        return self.spark.read.parquet(f"{self.path(name)}/batch={batch_id}")

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Store a batch's rows in its own folder; a replayed batch replaces them."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch_id}")

    # keyed state, versioned by micro-batch --------------------------------
    def read_state(self, name: str, schema, before: int | None = None) -> DataFrame:
        """The newest complete version of a keyed state table, or the newest that an earlier batch stored (empty when none).

        A batch must read with ``before`` set to its own id: it then never reads
        the version that it writes, even when it is replayed.
        """
        latest = self.read(f"{name}__versions", "version bigint", before).agg(F.max("version")).first()[0]
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(f"{name}/v={latest}"))

    def write_state(self, name: str, df: DataFrame, version: int) -> None:
        """Write a new version of a keyed state table and then record it as complete."""
        df.write.mode("overwrite").parquet(self.path(f"{name}/v={version}"))
        self.append(f"{name}__versions", self.spark.createDataFrame([(version,)], "version bigint"), version)


def new_items(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """A batch's item texts that are not stored yet: ``_digest``, ``landedAt`` of the first landing, and ``item``.

    Texts are dealt over all shuffle partitions by digest before anything is
    parsed. Parsing costs far more than reading, so the file splits, sized by
    bytes and about as many as there are cores, would leave cores idle.
    """
    partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = batch.select(item_digest(F.col("item")).alias("_digest"), "landedAt", "item").repartition(partitions, "_digest")
    first = dealt.groupBy("_digest").agg(F.min("landedAt").alias("landedAt"), F.first("item").alias("item"))
    return first.join(seen.select("_digest"), "_digest", "left_anti")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything landed so far in micro-batches, then stop; progress is kept in ``checkpoint``."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
