"""Streaming ingest jobs over the landing folder.

Each job reads its landed source as a file stream (new files are new
micro-batches), processes every available file and stops; run again, it
resumes from its checkpoint.  Results equal the batch jobs over the whole
input, whatever the batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import numbers as N
from tallyhouse.functions import variant as V
from tallyhouse.operators.latest import latest_by, latest_with_ties
from tallyhouse.plans import audit as AU
from tallyhouse.plans import cases as CA
from tallyhouse.plans import datasets as DS
from tallyhouse.plans import metadata as ME
from tallyhouse.plans import templates as TE
from tallyhouse.plans import verifications as VE
from tallyhouse.schemas import AUDIT, CASES, LANDED, METADATA, TEMPLATES, VERIFICATIONS
from tallyhouse.sources.landed import source_path
from tallyhouse.streaming.ledger import StreamTables, new_items, run_available

_DIGEST = T.StructField("_digest", T.StringType())
_LANDED = T.StructField("landedAt", T.TimestampType())


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType([*fields, *schema.fields])


def read_stream(spark: SparkSession, landing: str, name: str, batches: int = 1) -> DataFrame:
    """A landed source as a file stream with its declared schema.

    A run takes all files that have landed since the last one in at most
    ``batches`` micro-batches of whole files, however many files there are: each
    batch also reads or rewrites what earlier ones stored, so a batch for every
    file would cost the square of the number of files.  The glob matches the
    source whether it lands as one file or as a folder of files.
    """
    path = source_path(landing, name) + "*"
    stream = spark.readStream.schema(LANDED[name])
    if batches > 1:
        files = len(spark.read.schema(LANDED[name]).parquet(path).inputFiles())
        stream = stream.option("maxFilesPerTrigger", max(1, -(-files // batches)))
    return stream.parquet(path)


# Documents ------------------------------------------------------------------

CASE_ROWS = _with(CASES, _DIGEST, _LANDED)
QUARANTINE = T.StructType([_DIGEST, T.StructField("documentId", T.StringType()), T.StructField("reason", T.StringType())])


def _classified_documents(items: DataFrame) -> DataFrame:
    return CA.classify_parsed(items.select("_digest", "landedAt", V.parse(F.col("item")).alias("_v")), ["landedAt"])


def ingest_documents(spark: SparkSession, landing: str) -> StreamTables:
    """Stream landed document items into the raw cases table and a quarantine of rejected items."""
    tables = StreamTables(spark, "documents", landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = tables.read("cases", CASE_ROWS, batch_id).select("_digest").unionByName(tables.read("quarantine", QUARANTINE, batch_id).select("_digest"))
        fresh = _classified_documents(new_items(batch, seen)).persist()
        tables.append("cases", fresh.where(F.col("reason").isNull()).select(*CASE_ROWS.fieldNames()), batch_id)
        rejected = fresh.where(F.col("reason").isNotNull())
        tables.append("quarantine", rejected.select("_digest", F.col("_rejectedId").alias("documentId"), "reason"), batch_id)
        fresh.unpersist()

    run_available(read_stream(spark, landing, "demand_documents"), handle, tables.checkpoint)
    return tables


def stream_ingest_documents(spark: SparkSession, landing: str) -> DataFrame:
    """The raw cases table as maintained by the document stream."""
    return ingest_documents(spark, landing).read("cases", CASE_ROWS).select(*CASES.fieldNames())


def stream_quarantine_documents(spark: SparkSession, landing: str) -> DataFrame:
    """The quarantine of rejected document items maintained by the document stream."""
    return ingest_documents(spark, landing).read("quarantine", QUARANTINE).select("documentId", "reason")


# Audit ----------------------------------------------------------------------

ARCHIVE_ROWS = _with(AUDIT, _DIGEST)


def stream_archive_events(spark: SparkSession, landing: str) -> DataFrame:
    """Each document's latest archive event or events, kept per document across micro-batches."""
    tables = StreamTables(spark, "archive_events", landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = tables.read_state("latest", ARCHIVE_ROWS, batch_id)
        fresh = new_items(batch.where(F.col("item").contains(AU.ARCHIVE_ACTION)), current)
        rows = AU.classify_events(fresh).select(*ARCHIVE_ROWS.fieldNames())
        tables.write_state("latest", latest_with_ties(current.unionByName(rows), "documentId", "createdTs"), batch_id)

    run_available(read_stream(spark, landing, "document_audit"), handle, tables.checkpoint)
    out = tables.read_state("latest", ARCHIVE_ROWS)
    return out.select("documentId", "auditRecordId", "createdTs", "lastArchiveReason", "lastArchiveComment")


ACTIVITY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("actionType", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("lateEvents", T.LongType()),
    ]
)
SEEN = T.StructType([_DIGEST])
# Days after a day's end during which its events still count as on time.
ACTIVITY_GRACE_DAYS = 2


def stream_daily_audit_activity(spark: SparkSession, landing: str) -> DataFrame:
    """Daily audit action counts; an item landing after its day plus the grace period counts as late.

    Identical item texts count once, at their first landing.  Counts are
    merged into the stored table per micro-batch.
    """
    tables = StreamTables(spark, "audit_activity", landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        items = new_items(batch, tables.read("seen", SEEN, batch_id)).select("_digest", "landedAt", V.parse(F.col("item")).alias("_v"))
        secs = N.truncate(N.to_double(V.at(F.col("_v"), "$.createdTs")))
        action = V.string_or_null(V.at(F.col("_v"), "$.actionType"))
        fresh = items.select("_digest", "landedAt", F.to_date(F.timestamp_seconds(secs)).alias("day"), action.alias("actionType")).persist()
        dated = fresh.where(F.col("day").isNotNull() & F.col("actionType").isNotNull())
        closes = F.to_timestamp(F.date_add(F.col("day"), ACTIVITY_GRACE_DAYS + 1))
        counts = dated.groupBy("day", "actionType").agg(
            F.count_if(F.col("landedAt") < closes).alias("events"), F.count_if(F.col("landedAt") >= closes).alias("lateEvents")
        )
        merged = (
            tables.read_state("activity", ACTIVITY, batch_id)
            .unionByName(counts)
            .groupBy("day", "actionType")
            .agg(F.sum("events").cast("bigint").alias("events"), F.sum("lateEvents").cast("bigint").alias("lateEvents"))
        )
        tables.write_state("activity", merged, batch_id)
        tables.append("seen", fresh.select("_digest"), batch_id)
        fresh.unpersist()

    run_available(read_stream(spark, landing, "document_audit"), handle, tables.checkpoint)
    return tables.read_state("activity", ACTIVITY)


# Verification pages -----------------------------------------------------------

PAGE_ROWS = T.StructType(
    [T.StructField("_fetchedAt", T.TimestampType()), T.StructField("_pageNo", T.IntegerType()), T.StructField("_rowNo", T.IntegerType()), *VERIFICATIONS.fields]
)


def stream_verification_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Report pages ingested as they land, one current row per requestId across retries and overlaps."""
    tables = StreamTables(spark, "verification_pages", landing)
    fields = spark.read.schema(LANDED["verify_fields"]).parquet(source_path(landing, "verify_fields"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fmap = VE.field_map(fields, batch)
        order = {"fetchedAt": "_fetchedAt", "pageNo": "_pageNo", "rowNo": "_rowNo"}
        latest = VE.latest_records(batch, fmap).withColumnsRenamed(order)
        rows = VE.typed_verifications(latest, fmap, keep=[*order.values()]).select(*PAGE_ROWS.fieldNames())
        current = tables.read_state("current", PAGE_ROWS, batch_id)
        best = latest_by(current.unionByName(rows), ["requestId"], [F.col("_fetchedAt"), F.col("_pageNo"), F.col("_rowNo")])
        tables.write_state("current", best.select(*PAGE_ROWS.fieldNames()), batch_id)

    run_available(read_stream(spark, landing, "verify_report_rows"), handle, tables.checkpoint)
    return tables.read_state("current", PAGE_ROWS).select(*VERIFICATIONS.fieldNames())


# Monthly summary ----------------------------------------------------------------

_SOURCES = ["demand_documents", "demand_metadata", "demand_templates", "document_audit"]
META_ROWS = _with(METADATA, _DIGEST)
TEMPLATE_ROWS = _with(TEMPLATES, _DIGEST)
CONTRIB = T.StructType(
    [
        T.StructField("documentId", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("sendingFirm", T.StringType()),
        T.StructField("uploaded", T.LongType()),
        T.StructField("archived", T.LongType()),
    ]
)

# Micro-batches that a run of the summary is divided into at most, so that a stop doesn't lose all its work.
SUMMARY_BATCHES = 3


def stream_monthly_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly per-firm upload and archive counts kept current as all four sources stream in.

    Per micro-batch the new items are added to the stream's raw tables, the
    documents they can affect are found (by document id, or by template id
    for template items), and those documents' contributions to the summary are
    recomputed and replace their earlier ones, so a moved document is
    retracted from its old month and firm.
    """
    tables = StreamTables(spark, "monthly_summary", landing)
    streams = [read_stream(spark, landing, n, SUMMARY_BATCHES).select(F.lit(n).alias("source"), "item", "landedAt") for n in _SOURCES]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        docs = batch.where(F.col("source") == "demand_documents")
        meta = batch.where(F.col("source") == "demand_metadata")
        tmpl = batch.where(F.col("source") == "demand_templates")
        aud = batch.where((F.col("source") == "document_audit") & F.col("item").contains(AU.ARCHIVE_ACTION))

        new_cases = _classified_documents(new_items(docs, tables.read("cases", CASE_ROWS, batch_id)))
        new_cases = new_cases.where(F.col("reason").isNull()).select(*CASE_ROWS.fieldNames())
        meta_parsed = ME.parsed_metadata(meta.select("item"))
        new_meta = meta_parsed.where(F.col("reason").isNull()).select("_digest", *ME._classified_columns()).select(*META_ROWS.fieldNames())
        new_meta = new_meta.dropDuplicates(["_digest"]).join(tables.read("metadata", META_ROWS, batch_id).select("_digest"), "_digest", "left_anti")
        new_tmpl = TE.build_templates_with_digest(tmpl).join(tables.read("templates", TEMPLATE_ROWS, batch_id).select("_digest"), "_digest", "left_anti")
        new_audit = AU.classify_audit(aud).select("_digest", *AUDIT.fieldNames()).join(
            tables.read("audit", ARCHIVE_ROWS, batch_id).select("_digest"), "_digest", "left_anti"
        )
        added = {"cases": new_cases, "metadata": new_meta, "templates": new_tmpl, "audit": new_audit}
        for name, rows in added.items():
            tables.append(name, rows, batch_id)
        new_cases, new_meta, new_tmpl, new_audit = (tables.stored_by(name, batch_id) for name in added)

        cases = tables.read("cases", CASE_ROWS)
        metadata = tables.read("metadata", META_ROWS)
        templates = tables.read("templates", TEMPLATE_ROWS)
        audit = tables.read("audit", ARCHIVE_ROWS)
        changed_templates = new_tmpl.select(F.col("templateId").alias("demandTemplateId")).distinct()
        touched = (
            new_cases.select("documentId")
            .unionByName(new_meta.select("documentId"))
            .unionByName(new_audit.select("documentId"))
            .unionByName(metadata.join(changed_templates, "demandTemplateId", "left_semi").select("documentId"))
            .where(F.col("documentId").isNotNull())
            .distinct()
        )
        sel_cases = cases.join(touched, "documentId", "left_semi").select(*CASES.fieldNames())
        sel_meta = metadata.join(touched, "documentId", "left_semi").select(*METADATA.fieldNames())
        sel_audit = audit.join(touched, "documentId", "left_semi").select(*AUDIT.fieldNames())
        tmpls = templates.select(*TEMPLATES.fieldNames())
        up = DS.demands_uploaded(sel_cases, sel_meta, tmpls)
        ar = DS.demands_archived(sel_cases, sel_meta, tmpls, sel_audit)
        up_rows = up.groupBy(F.col("precedentDocumentId").alias("documentId"), F.date_format("demandUploadedDate", "yyyy-MM").alias("month"), "sendingFirm").agg(
            F.count(F.lit(1)).alias("uploaded")
        ).withColumn("archived", F.lit(0).cast("bigint"))
        ar_rows = ar.groupBy(F.col("precedentDocumentId").alias("documentId"), F.date_format("demandArchivedDate", "yyyy-MM").alias("month"), "sendingFirm").agg(
            F.count(F.lit(1)).alias("archived")
        ).withColumn("uploaded", F.lit(0).cast("bigint"))
        fresh = up_rows.unionByName(ar_rows).select(*CONTRIB.fieldNames())
        current = tables.read_state("contributions", CONTRIB, batch_id)
        kept = current.join(touched, "documentId", "left_anti")
        tables.write_state("contributions", kept.unionByName(fresh), batch_id)
        batch.unpersist()

    run_available(union, handle, tables.checkpoint)
    contrib = tables.read_state("contributions", CONTRIB)
    up = contrib.where(F.col("uploaded") > 0).groupBy("month", "sendingFirm").agg(F.sum("uploaded").alias("uploaded"))
    ar = contrib.where(F.col("archived") > 0).groupBy("month", "sendingFirm").agg(F.sum("archived").alias("archived"))
    joined = up.join(ar, ["month", "sendingFirm"], "full")
    return joined.select(
        "month",
        "sendingFirm",
        F.coalesce("uploaded", F.lit(0)).cast("bigint").alias("uploaded"),
        F.coalesce("archived", F.lit(0)).cast("bigint").alias("archived"),
    )
