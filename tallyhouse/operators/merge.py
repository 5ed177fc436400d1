"""Keyed merge of updates into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_by_key(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is absent from ``updates``, plus every update row.

    Updates replace stored rows with an equal key (NULL keys match each other,
    as a NULL key is one key here); stored rows missing from the updates are
    kept.  ``updates`` must hold one row per key.
    """
    cond = None
    for k in keys:
        eq = stored[k].eqNullSafe(updates[k])
        cond = eq if cond is None else cond & eq
    kept = stored.join(updates, cond, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))
