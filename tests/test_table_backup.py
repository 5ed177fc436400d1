"""CSV backups restore the same rows, also from files whose columns differ."""

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse import jobs
from tallyhouse.schemas import RAW_CASES
from tallyhouse.sinks.table_backup import column_profile, read_backup, write_backup

# Made-up values that CSV files often lose.
TEXTS = [None, "", " ", " a ", '"', '""', 'say "hi", then', "\\", "\\N", "\\E", "\\\\n", "\\\n", "\n", "\r\n", "a\rb\\r", "\t", "NULL", "null", "é é 日本", "\u0001", " ", "#x", "1e5", ",", "'", "a\\\\", "﻿x"]
SCHEMA = "t string, l array<string>, n bigint, d double, b boolean, day date, at timestamp_ntz"


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def plain(df):
    return sorted(map(repr, df.collect()))


def test_rows_come_back_equal(spark):
    numbers = [None, 0.1, -1e300, 5e-324, math.inf, math.nan, -0.0, 123456789.123456789]
    rows = []
    for k, text in enumerate(TEXTS):
        moment = dt.datetime(2024, 2, 29, 1, 2, 3, k)
        rows.append((text, [text, "x", None] if k % 3 else ([] if k % 2 else None), k * 10**15, numbers[k % 8], [True, False, None][k % 3], moment.date(), moment))
    table = spark.createDataFrame(rows + rows[:5], SCHEMA).repartition(3)
    path = folder()
    write_backup(table, path)
    restored = read_backup(spark, path, table.schema)
    assert restored.schema == table.schema and plain(restored) == plain(table)
    assert len(spark.read.text(path).collect()) == len(rows) + 5 + 3  # a line for each row and header


def test_columns_are_matched_by_header(spark):
    path = folder()
    write_backup(spark.createDataFrame([("a", 1, "x")], "t string, n bigint, other string").coalesce(1), path)
    spark.createDataFrame([("2", "b")], "n string, t string").coalesce(1).write.mode("append").option("header", True).csv(path)
    spark.createDataFrame([("c",)], "t string").coalesce(1).write.mode("append").option("header", True).csv(path)
    restored = read_backup(spark, path, T.StructType.fromDDL("n bigint, missing array<string>, t string"))
    assert sorted(map(tuple, restored.collect()), key=lambda r: r[2]) == [(1, None, "a"), (2, None, "b"), (None, None, "c")]


def test_profile_of_filled_and_empty_tables(spark):
    table = spark.createDataFrame([("", []), (None, None), (" ", [""])], "t string, l array<string>")
    assert [tuple(r) for r in column_profile(table, "x").collect()] == [("x", "t", 3, 1, 1), ("x", "l", 3, 1, 0)]
    path = folder()
    write_backup(table.limit(0), path)
    assert [tuple(r) for r in column_profile(read_backup(spark, path, table.schema), "x").collect()] == [("x", "t", 0, 0, 0), ("x", "l", 0, 0, 0)]


def test_landed_tables_restore(spark, small, fresh_warehouse):
    cases = jobs.build_cases(spark, small)
    path = folder()
    write_backup(cases, path)
    assert plain(read_backup(spark, path, RAW_CASES.schema)) == plain(cases)
    profile = jobs.backup_raw_tables(spark, small)
    assert profile.groupBy("tableName").agg(F.min("rowCount") == F.max("rowCount")).distinct().count() == 5 and profile.count() == 17 + 8 + 4 + 6 + 46
