"""Grouped statistics computed from value histograms.

Values are first counted per (group, value), which Spark combines map-side,
so a group's work is bounded by its number of distinct values rather than its
rows.  The exact median is then read off the running counts of that histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def grouped_distribution(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Per group: ``n``, ``mean``, exact ``median`` (mean of the two middle values when even), ``max``.

    NULL values are ignored; NULL group keys form their own group.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    hist = hist.withColumn("_cum", F.sum("_n").over(ordered)).withColumn("_total", F.sum("_n").over(whole))
    low_rank = F.floor((F.col("_total") + 1) / 2)
    high_rank = F.floor(F.col("_total") / 2) + 1

    def value_at(rank):
        return F.min(F.when((F.col("_cum") >= rank) & (F.col("_cum") - F.col("_n") < rank), F.col(value)))

    return hist.groupBy(*groups).agg(
        F.sum("_n").alias("n"),
        (F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).alias("mean"),
        ((value_at(low_rank) + value_at(high_rank)) / 2).alias("median"),
        F.max(value).alias("max"),
    )
