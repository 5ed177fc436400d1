"""Landed sources: items from the key-value store and report pages, one per row.

Each source is a Parquet table named after the source under a landing folder
(a single file or a folder of files; file splits are the scan segments).
Reads declare their schema, so a drifted landing fails at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhouse.schemas import LANDED


def source_path(landing: str, name: str) -> str:
    return f"{landing.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, landing: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one landed source with its declared schema.

    ``partitions`` redistributes the rows before they are parsed, for a landing
    of a few large files on many cores; by default the file splits are kept.
    """
    rows = spark.read.schema(LANDED[name]).parquet(source_path(landing, name))
    return rows if partitions is None else rows.repartition(partitions)


def read_items(spark: SparkSession, landing: str, name: str, contains: str | None = None) -> DataFrame:
    """Read a landed item source; optionally keep only items whose text contains a marker.

    The marker test runs on the raw text before any JSON parsing, so a scan for
    one action type parses only the candidate rows.
    """
    df = read_source(spark, landing, name)
    if contains is not None:
        df = df.where(F.col("item").contains(contains))
    return df


def item_digest(text: Column) -> Column:
    """A 256-bit digest of an item text; identical texts share it, so rows can be
    de-duplicated on a short key after their large text has been projected away."""
    return F.sha2(text, 256)


def capped_rows(df: DataFrame, n: int | None, order: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows, the first ``n`` in ``order`` when given; all rows when ``n`` is None."""
    if n is None:
        return df
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def segment_capped(df: DataFrame, n: int | None, segment: str = "scanSegment", segments: int = 5) -> DataFrame:
    """A debug read taking at most ``max(1, n // segments)`` rows per segment and ``n`` overall.

    Any rows of a segment will do, so nothing is sorted by content: Spark keeps
    the first rows of each segment within a task before the shuffle.  The result
    can hold fewer than ``n`` rows.  With ``n`` None the whole input is returned.
    """
    if n is None:
        return df
    per_segment = max(1, n // segments)
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(segment).orderBy("landedAt")))
    return ranked.where(F.col("_rank") <= per_segment).drop("_rank").limit(n)
