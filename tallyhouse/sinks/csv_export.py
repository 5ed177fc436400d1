"""CSV export for spreadsheet users: text columns, one header line per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How instants are written: UTC, second precision, with a 'Z' suffix.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "encoding": "UTF-8"}
# Writing: '' is written as a quoted empty field, NULL as an unquoted one.
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading: Spark maps both kinds of empty field to its null text, so quoted
# empty fields are read as a marker first and turned into '' afterwards.
_EMPTY_MARK = "\u0001"
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true"}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as the text written to the file: instants in UTC, lists as JSON arrays."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, INSTANT_FORMAT)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header-bearing CSV folder: NULL as an empty unquoted field, '' as "" ."""
    as_text(df).write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported folder back, every column as text, empty unquoted fields as NULL."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])
