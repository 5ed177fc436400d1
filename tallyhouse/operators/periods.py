"""Change periods: runs of consecutive rows with an equal value (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def change_periods(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Per key, in ascending ``order``, one row per run of equal ``value`` (NULL equals NULL).

    Returns ``key, value, fromOrder, toOrder, isCurrent`` where the current
    period is the one holding the key's greatest ``order``.
    """
    w = Window.partitionBy(key).orderBy(order)
    prev = F.lag(F.struct(F.col(value).alias("v"))).over(w)
    starts = prev.isNull() | ~prev["v"].eqNullSafe(F.col(value))
    marked = df.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn("_period", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    periods = marked.groupBy(key, "_period").agg(
        F.first(value).alias(value), F.min(order).alias("fromOrder"), F.max(order).alias("toOrder")
    )
    last = Window.partitionBy(key)
    return periods.withColumn("isCurrent", F.col("toOrder") == F.max("toOrder").over(last)).drop("_period")
