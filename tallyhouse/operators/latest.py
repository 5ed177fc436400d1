"""Latest-row selection: one row per key, or all rows tied at a key's greatest time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right, NULL lowest).

    Remaining ties go to the greatest whole row, so the choice is repeatable.
    This is an aggregation of ``max(struct(order..., row))``: it combines rows
    map-side before the shuffle, so a key holding a large share of the rows
    reaches its reducer as one row per map task.  NULL keys form their own group.
    """
    columns = df.columns
    ranked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    )
    top = df.groupBy(*keys).agg(F.max(ranked).alias("_top"))
    return top.select(*[F.col("_top._row")[c].alias(c) for c in columns])


def nulls_highest(c: Column) -> list[Column]:
    """Order terms that rank NULL above every value."""
    return [c.isNull(), c]


def latest_with_ties(df: DataFrame, key: str, time: str) -> DataFrame:
    """All rows whose ``time`` equals the greatest ``time`` of their ``key``.

    Rows with a NULL key or time never qualify.  ``rank() == 1`` keeps every
    tied row; Spark plans it with a partial group limit ahead of the shuffle.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    return valid.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
