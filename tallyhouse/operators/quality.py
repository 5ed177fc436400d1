"""Data-quality findings: required fields, unique keys and row-count reconciliation.

Each check returns a DataFrame of findings; a publish goes ahead only when all
of them are empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_fields(required: list[str]) -> Column:
    """The names of the NULL columns among ``required``, in the given order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )


def required_field_findings(df: DataFrame, table: str, row_key: str, required: list[str]) -> DataFrame:
    """One finding per row with at least one NULL required column."""
    return (
        df.select(F.lit(table).alias("tableName"), F.col(row_key).alias("rowKey"), missing_fields(required).alias("missingFields"))
        .where(F.size("missingFields") > 0)
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once; keys containing a NULL never collide."""
    return (
        df.select(*keys)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def missing_any(columns: Iterable[str]) -> Column:
    """True for a row with a NULL in any of the columns."""
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out
