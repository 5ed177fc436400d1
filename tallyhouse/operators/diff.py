"""Keyed difference of two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_diff(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Key values whose rows differ between ``old`` and ``new``, with the kind of change.

    'inserted' only in new, 'deleted' only in old, 'changed' in both with some
    other column different (NULL equals NULL, arrays compared in order).  Rows
    whose key contains a NULL cannot be matched by key; they are compared as
    whole rows instead.
    """
    others = [c for c in new.columns if c not in keys]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    o = old.where(has_key).select(*keys, F.struct(*others).alias("_old"))
    n = new.where(has_key).select(*keys, F.struct(*others).alias("_new"))
    keyed = (
        o.join(n, keys, "full")
        .select(
            *keys,
            F.when(F.col("_old").isNull(), F.lit("inserted"))
            .when(F.col("_new").isNull(), F.lit("deleted"))
            .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed"))
            .alias("change"),
        )
        .where(F.col("change").isNotNull())
    )
    old_null = old.where(~has_key).select(*new.columns)
    new_null = new.where(~has_key).select(*new.columns)
    inserted = new_null.exceptAll(old_null).select(*keys, F.lit("inserted").alias("change"))
    deleted = old_null.exceptAll(new_null).select(*keys, F.lit("deleted").alias("change"))
    return keyed.unionByName(inserted).unionByName(deleted)
