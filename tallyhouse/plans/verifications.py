"""The typed verification table, built from landed report rows and the field catalog.

Report records map field ids (as text) to ``{"value": v}``.  Column names come
from the catalog labels by the camel-case rule.  The catalog is a schema-sized
table (one row per report field), so it is collected, with a size check, to
build one projection; the records themselves stay distributed throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import json_text as J
from tallyhouse.functions import numbers as N
from tallyhouse.functions import per_context
from tallyhouse.functions import text as X
from tallyhouse.functions import times as TM
from tallyhouse.functions import variant as V
from tallyhouse.operators.latest import latest_by
from tallyhouse.schemas import MONEY_COLUMNS, USER_COLUMNS, VERIFICATIONS
from tallyhouse.session import checkpointed

REQUEST_ID = "requestId"


class ReportSchemaError(ValueError):
    """The landed report does not fit the verification table."""


def field_names(fields: DataFrame) -> DataFrame:
    """The catalog with the column name each label gives."""
    return fields.select("id", "label", "fieldType", X.camel_case(F.col("label")).alias("columnName"))


def record_keys(report_rows: DataFrame) -> DataFrame:
    """Distinct field ids (as text) used as keys by any record."""
    keys = F.map_keys(F.from_json(F.col("record"), "map<string,string>"))
    return report_rows.select(F.explode(keys).alias("key")).distinct()


def report_field_names(fields: DataFrame, report_rows: DataFrame) -> DataFrame:
    """One row per catalog field: its column name, whether the report uses it, and whether the name collides."""
    named = field_names(fields)
    used = record_keys(report_rows).withColumnRenamed("key", "_key")
    counts = named.groupBy("columnName").agg(F.count(F.lit(1)).alias("_n"))
    out = named.join(used, named["id"].cast("string") == used["_key"], "left").join(counts, "columnName")
    return out.select(
        "id", "label", "columnName", F.col("_key").isNotNull().alias("inReport"), (F.col("_n") > 1).alias("collides")
    )


def report_column_findings(fields: DataFrame, report_rows: DataFrame, target: T.StructType = VERIFICATIONS) -> DataFrame:
    """Schema drift between the report and the target table; no rows when the report fits.

    Problems: 'unknown_id' (a record key missing from the catalog),
    'not_in_target' (a report id's name the table lacks), 'missing_in_report'
    (a table column no report id produces), 'collision' (a name produced by two
    or more report ids).
    """
    return _column_findings(fields, checkpointed(record_keys(report_rows)), target)


def _column_findings(fields: DataFrame, keys: DataFrame, target: T.StructType) -> DataFrame:
    spark = fields.sparkSession
    named = field_names(fields).select(F.col("id").cast("string").alias("key"), "columnName")
    unknown = keys.join(named, "key", "left_anti").select(F.lit("unknown_id").alias("problem"), F.col("key").alias("name"))
    produced = keys.join(named, "key")
    targets = spark.createDataFrame([(f.name,) for f in target.fields], "columnName string")
    not_in_target = produced.join(targets, "columnName", "left_anti").select(
        F.lit("not_in_target").alias("problem"), F.col("columnName").alias("name")
    )
    missing = targets.join(produced, "columnName", "left_anti").select(
        F.lit("missing_in_report").alias("problem"), F.col("columnName").alias("name")
    )
    collision = (
        produced.groupBy("columnName")
        .agg(F.countDistinct("key").alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.lit("collision").alias("problem"), F.col("columnName").alias("name"))
    )
    return unknown.unionByName(not_in_target).unionByName(missing).unionByName(collision).distinct()


@dataclass(frozen=True)
class FieldMap:
    """Target column name -> report field id (as text), for the columns the report carries."""

    ids: dict[str, str]

    def id_of(self, column: str) -> str:
        if column not in self.ids:
            raise ReportSchemaError(f"no report field gives column {column!r}")
        return self.ids[column]


def field_map(fields: DataFrame, report_rows: DataFrame, target: T.StructType = VERIFICATIONS) -> FieldMap:
    """Check the report against the catalog and the target, and map target columns to field ids.

    Raises ``ReportSchemaError`` on an unknown id, a name collision, a name the
    table lacks, or a table column the report does not carry.
    """
    keys = checkpointed(record_keys(report_rows))
    findings = _column_findings(fields, keys, target)
    problems = findings.groupBy("problem").count().orderBy("problem").collect()
    if problems:
        examples = ", ".join(f"{r.problem}:{r.name}" for r in findings.orderBy("problem", "name").limit(len(target)).collect())
        total = ", ".join(f"{r['count']} {r.problem}" for r in problems)
        raise ReportSchemaError(f"report does not fit the verification table ({total}; check_report_columns lists all): {examples}")
    named = field_names(fields).select(F.col("id").cast("string").alias("key"), "columnName")
    rows = keys.join(named.where(F.col("columnName").isin(target.fieldNames())), "key").collect()
    return FieldMap({r.columnName: r.key for r in rows})


def _value(field_id: str) -> Column:
    return V.at(F.col("_rec"), f"{V.key(field_id)}.value")


def request_id(field_id: str, record: Column | None = None) -> Column:
    """The request id of a raw record text, as an integer (NULL when not a whole number)."""
    record = F.col("record") if record is None else record
    raw = F.get_json_object(record, f"$['{field_id}'].value")
    number = F.when(N.numeric_text(raw), F.trim(raw).cast("double"))
    return F.when(number == F.floor(number), N.round_half_away(number, "int"))


def latest_records(report_rows: DataFrame, fmap: FieldMap) -> DataFrame:
    """One record per requestId: the latest fetch, then highest page, then row.

    Records without a usable request id are dropped.
    """
    keyed = report_rows.select(request_id(fmap.id_of(REQUEST_ID)).alias("_requestId"), "fetchedAt", "pageNo", "rowNo", "record")
    keyed = keyed.where(F.col("_requestId").isNotNull())
    return latest_by(keyed, ["_requestId"], [F.col("fetchedAt"), F.col("pageNo"), F.col("rowNo")])


def clean_money(v: Column) -> Column:
    """Money: '$' and ',' dropped, trimmed; a plain signed decimal number gives its value, else NULL."""
    s = X.strip(F.regexp_replace(V.text(v), "[$,]", ""))
    return F.when(V.is_number(v), F.try_variant_get(v, "$", "double")).when(
        V.is_string(v) & F.coalesce(s.rlike(N.PLAIN_DECIMAL), F.lit(False)), s.try_cast("double")
    )


def user_text(v: Column, field_id: str) -> Column:
    """A user value as JSON text in the ``json.dumps`` layout; text as given, '' NULL."""
    raw = J.value_text(F.col("record"), f"$['{field_id}'].value")
    return (
        F.when(V.is_object(v) | V.is_array(v), J.spaced(raw))
        .when(V.is_string(v) & (V.text(v) != ""), V.text(v))
        .when(~V.is_string(v), V.text(v))
    )


def clean_value(column: str, dtype: T.DataType, field_id: str) -> Column:
    """The cleaned, typed value of one target column."""
    v = _value(field_id)
    if column in MONEY_COLUMNS:
        out = clean_money(v)
    elif column in USER_COLUMNS:
        out = user_text(v, field_id)
    elif isinstance(dtype, T.TimestampNTZType):
        out = TM.clean_timestamp(v)
    elif isinstance(dtype, T.DateType):
        out = TM.clean_date(v)
    elif isinstance(dtype, T.DoubleType):
        out = N.to_double(v)
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        out = N.round_half_away(N.to_double(v), dtype.simpleString())
    elif isinstance(dtype, T.BooleanType):
        out = F.try_variant_get(v, "$", "boolean")
    else:
        out = V.text(v)
    return out.cast(dtype)


def is_blank(field_id: str) -> Column:
    """A source value is blank when null, missing or text empty after trimming."""
    v = _value(field_id)
    return v.isNull() | V.is_null(v) | (V.is_string(v) & (X.strip(V.text(v)) == ""))


def cleaned_columns() -> list[str]:
    """The columns the cleaning rules apply to: money, timestamp and date columns."""
    return [
        f.name
        for f in VERIFICATIONS.fields
        if f.name in MONEY_COLUMNS or isinstance(f.dataType, (T.TimestampNTZType, T.DateType))
    ]


@per_context
def _typed_columns(ids: tuple[tuple[str, str], ...], target_json: str) -> list[Column]:
    fmap = FieldMap(dict(ids))
    target = T.StructType.fromJson(__import__("json").loads(target_json))
    return [clean_value(f.name, f.dataType, fmap.id_of(f.name)).alias(f.name) for f in target.fields]


def typed_verifications(records: DataFrame, fmap: FieldMap, target: T.StructType = VERIFICATIONS, keep: list[str] | None = None) -> DataFrame:
    """The target table's columns, cleaned and typed, from one record per row, after the columns named in ``keep``."""
    keep = keep or []
    parsed = records.select(*keep, "record", V.parse(F.col("record")).alias("_rec"))
    return parsed.select(*keep, *_typed_columns(tuple(sorted(fmap.ids.items())), target.json()))


def build_verifications(report_rows: DataFrame, fields: DataFrame) -> DataFrame:
    """The 46-column verification table: one cleaned row per requestId.

    Fails with ``ReportSchemaError`` when the report does not fit the table.
    """
    fmap = field_map(fields, report_rows)
    return typed_verifications(latest_records(report_rows, fmap), fmap)


def cleaning_null_counts(report_rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Per cleaned column: non-blank source values, and how many of them the cleaning turned into NULL."""
    fmap = field_map(fields, report_rows)
    records = latest_records(report_rows, fmap).select("record", V.parse(F.col("record")).alias("_rec"))
    aggs = []
    names = cleaned_columns()
    for name in names:
        fid = fmap.id_of(name)
        dtype = VERIFICATIONS[name].dataType
        present = ~is_blank(fid)
        aggs.append(F.count_if(present).alias(f"{name}__src"))
        aggs.append(F.count_if(present & clean_value(name, dtype, fid).isNull()).alias(f"{name}__null"))
    wide = records.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__src`, `{n}__null`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (columnName, sourceValues, nulled)").select(
        "columnName", F.col("sourceValues").cast("bigint"), F.col("nulled").cast("bigint")
    )


def _request_field(fields: DataFrame) -> str:
    named = field_names(fields).where(F.col("columnName") == REQUEST_ID).select(F.col("id").cast("string").alias("k"))
    ids = [r.k for r in named.limit(2).collect()]
    if len(ids) != 1:
        raise ReportSchemaError(f"expected one catalog field named {REQUEST_ID}, found {"none" if not ids else "several"}")
    return ids[0]


def distinct_requests(report_rows: DataFrame, fields: DataFrame) -> int:
    """How many requests the landed report rows name."""
    ids = report_rows.select(request_id(_request_field(fields)).alias("id")).where(F.col("id").isNotNull())
    return ids.distinct().count()


def page_accounts(report_rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Per landed report page, what became of its rows: loaded, replaced by another copy, or without a request id."""
    page = ["fetchedAt", "pageNo"]
    keyed = report_rows.select(request_id(_request_field(fields)).alias("_requestId"), *page, "rowNo")
    used = latest_by(keyed.where(F.col("_requestId").isNotNull()), ["_requestId"], [F.col(c) for c in [*page, "rowNo"]])
    used = used.groupBy(*page).agg(F.count(F.lit(1)).alias("_loaded"))
    landed = keyed.groupBy(*page).agg(F.count(F.lit(1)).alias("rowsLanded"), F.count_if(F.col("_requestId").isNull()).alias("withoutId"))
    loaded = F.coalesce("_loaded", F.lit(0).cast("bigint"))
    replaced = F.col("rowsLanded") - loaded - F.col("withoutId")
    return landed.join(used, page, "left").select(*page, "rowsLanded", loaded.alias("loaded"), replaced.alias("replaced"), "withoutId")


def canonical_record(record: Column) -> Column:
    """A record as text that is equal for equal content: keys in order, and numbers by value, so 100 equals 1e2."""

    def entry(_: Column, field: Column) -> Column:
        value = V.at(field, "$.value")
        exact = F.try_variant_get(value, "$", "decimal(38,10)").cast("string")
        number = F.concat_ws("|", exact, F.try_variant_get(value, "$", "double").cast("string"))
        return F.when(V.is_number(value), number).otherwise(F.to_json(field))

    fields = F.try_variant_get(record, "$", "map<string,variant>")
    return F.coalesce(F.to_json(F.transform_values(fields, entry)), F.to_json(record))


def report_repeats(report_rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Requests found in two or more report rows: rows, distinct parsed records and distinct pages."""
    request = request_id(_request_field(fields))
    keyed = report_rows.select(
        request.alias("requestId"),
        "pageNo",
        canonical_record(V.parse(F.col("record"))).alias("_canonical"),
    ).where(F.col("requestId").isNotNull())
    grouped = keyed.groupBy("requestId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_canonical").alias("distinctRecords"),
        F.countDistinct("pageNo").alias("pages"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "requestId", F.col("rows").cast("bigint"), F.col("distinctRecords").cast("bigint"), F.col("pages").cast("bigint")
    )
