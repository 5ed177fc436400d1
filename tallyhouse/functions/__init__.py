"""Column expressions shared by the builders and reports; all run inside the JVM."""

from __future__ import annotations

import functools


def per_context(fn):
    """Build a set of column expressions once per Spark context.

    The builders' expressions have thousands of nodes and each node is a call
    into the JVM; the unresolved expressions can be reused by every query of
    the same context, so they are built once.
    """
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        from pyspark import SparkContext

        key = (id(SparkContext._active_spark_context), args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
