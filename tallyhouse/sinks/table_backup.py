"""Table backups as CSV files that restore to exactly the same rows.

Every file has a header line and one line for each row.  Fields are text, with
these escapes: \\N for NULL, \\E for an empty text, \\n and \\r for line breaks and
\\\\ for a backslash.  So no row spans lines, and Spark can read parts of a file at
once.  Lists are written as JSON.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_NESTED = (T.ArrayType, T.MapType, T.StructType)


def escaped(text: Column) -> Column:
    for plain, code in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return F.when(text.isNull(), "\\N").when(text == "", "\\E").otherwise(text)


def unescaped(field: Column) -> Column:
    """The text of a field; an empty field, which backups don't write, counts as NULL."""
    pieces = F.transform(
        F.split(field, r"\\\\", -1),  # between escaped backslashes, every other escape stands for itself
        lambda piece: F.replace(F.replace(piece, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.when(field == "\\E", "").when((field != "\\N") & (field != ""), F.array_join(pieces, "\\"))


def write_backup(df: DataFrame, path: str) -> None:
    """Write a table to a new folder of CSV files."""
    fields = [
        escaped(F.to_json(f.name) if isinstance(f.dataType, _NESTED) else F.col(f.name).cast("string")).alias(f.name) for f in df.schema.fields
    ]
    df.select(*fields).write.mode("errorifexists").options(quoteAll="true", **_FORMAT).csv(path)


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder by their header.  Only first lines are read, many files at a time."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [x.getPath() for x in files.listStatus(folder) if x.isFile() and x.getLen() and not x.getPath().getName().startswith(("_", "."))]

    def header(file) -> tuple[str, ...]:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(files.open(file), "UTF-8"))
        try:
            return tuple(next(csv.reader([reader.readLine()])))
        finally:
            reader.close()

    out: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(found, pool.map(header, found)):
            out.setdefault(names, []).append(file.toString())
    return out


def read_backup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Restore a table from the CSV files of a folder.

    Columns are matched by the name in each file's own header, so files may differ
    in their columns and order.  A column that a file lacks is NULL in its rows;
    columns that the table lacks are ignored.
    """
    out = spark.createDataFrame([], schema)
    for names, files in _headers(spark, path).items():
        rows = spark.read.schema(T.StructType([T.StructField(f"_{k}", T.StringType()) for k in range(len(names))])).options(**_FORMAT).csv(files)
        columns = []
        for field in schema.fields:
            if field.name not in names:
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            text = unescaped(F.col(f"_{names.index(field.name)}"))
            value = F.from_json(text, field.dataType) if isinstance(field.dataType, _NESTED) else text.cast(field.dataType)
            columns.append(value.alias(field.name))
        out = out.unionByName(rows.select(*columns))
    return out


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: the table's rows, the column's NULLs and its empty texts."""
    counts = [F.count(F.lit(1)).alias("_rows")]
    for k, field in enumerate(df.schema.fields):
        blank = F.col(field.name) == "" if isinstance(field.dataType, T.StringType) else F.lit(False)
        counts += [F.count_if(F.col(field.name).isNull()).alias(f"_n{k}"), F.count_if(blank).alias(f"_b{k}")]
    each = [F.struct(F.lit(name).alias("columnName"), F.col("_rows").alias("rowCount"), F.col(f"_n{k}").alias("nulls"), F.col(f"_b{k}").alias("blanks")) for k, name in enumerate(df.columns)]
    return df.agg(*counts).select(F.lit(table).alias("tableName"), F.inline(F.array(*each)))
