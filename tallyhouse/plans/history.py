"""Versioned tables kept current as items land: merges by key and the firm history of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhouse.operators.latest import latest_by
from tallyhouse.operators.periods import change_periods
from tallyhouse.plans import cases as CA
from tallyhouse.plans import metadata as ME
from tallyhouse.plans.templates import client_level
from tallyhouse.schemas import CASES, CURATED_FIRM_HISTORY, METADATA, RAW_SENDER_VERSIONS
from tallyhouse.session import checkpointed
from tallyhouse.sinks.warehouse import Buckets, KeyChange, Warehouse
from tallyhouse.functions import variant as V
from tallyhouse.sources.landed import item_digest


def _first_landing(rows: DataFrame) -> DataFrame:
    """Each row with the earliest landing time of its item text."""
    return rows.withColumn("_firstLanded", F.min("landedAt").over(Window.partitionBy("_digest")))


def latest_document_versions(documents: DataFrame) -> DataFrame:
    """One case row per (documentId, version): the item landed last wins, ties to the greatest item text.

    An item's landing time is its earliest landing; NULL document ids form their own key.
    """
    rows = CA.classify_parsed(CA.parse_documents(documents, ["item", "landedAt"]), ["item", "landedAt"])
    rows = _first_landing(rows.where(F.col("reason").isNull()))
    best = latest_by(rows, ["documentId", "version"], [F.col("_firstLanded"), F.col("item")])
    return best.select(*CASES.fieldNames())


def latest_metadata_by_document(metadata: DataFrame) -> DataFrame:
    """One metadata row per documentId ('unknown' included): the item landed last wins, ties to the greatest text."""
    parsed = metadata.select(
        item_digest(F.col("item")).alias("_digest"), "item", "landedAt", V.parse(F.col("item")).alias("_v")
    )
    cols = ME.metadata_columns(F.col("_v"))
    rows = parsed.select(
        "_digest",
        "item",
        "landedAt",
        ME.reject_reason(F.col("_v")).alias("reason"),
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in METADATA.fields],
    )
    rows = _first_landing(rows.where(F.col("reason").isNull()))
    best = latest_by(rows, ["documentId"], [F.col("_firstLanded"), F.col("item")])
    return best.select(*METADATA.fieldNames())


def _sender_versions(rows: DataFrame) -> DataFrame:
    """One row per document and version, with the firm that sent it."""
    best = latest_by(rows, ["documentId", "version"], [F.col("sendingFirm"), F.col("matterName"), F.col("customerId")])
    return best.select(*RAW_SENDER_VERSIONS.schema.fieldNames())


def firm_periods(versions: DataFrame) -> DataFrame:
    """Periods of consecutive versions of each document sent by the same firm."""
    periods = change_periods(versions, "documentId", "version", "sendingFirm")
    return periods.select(
        "documentId",
        "sendingFirm",
        F.col("fromOrder").alias("fromVersion"),
        F.col("toOrder").alias("toVersion"),
        "isCurrent",
    )


def maintain_firm_history(warehouse: Warehouse, cases: DataFrame, buckets: int) -> DataFrame:
    """Splice the versions in ``cases`` into the stored periods and return the whole history.

    ``cases`` may hold all landed versions or only new ones, in any order: a version
    that lands late splits or joins the periods around it. Only documents with a
    version that is new or differs are computed again, and only their buckets are
    rewritten. Versions and periods are published together.
    """
    tables = [RAW_SENDER_VERSIONS, CURATED_FIRM_HISTORY]
    stored = [warehouse.current_buckets(spec) or Buckets(buckets) for spec in tables]
    known = warehouse.read(RAW_SENDER_VERSIONS) if stored[0].parts else cases.sparkSession.createDataFrame([], RAW_SENDER_VERSIONS.schema)
    landed = checkpointed(_sender_versions(cases.select(*RAW_SENDER_VERSIONS.schema.fieldNames())))
    changed = checkpointed(landed.exceptAll(known).select("documentId").distinct())
    of_changed = lambda rows: rows.join(changed.withColumnRenamed("documentId", "_id"), F.col("documentId").eqNullSafe(F.col("_id")), "left_semi")
    versions = checkpointed(_sender_versions(of_changed(known).unionByName(of_changed(landed))))
    new = [versions, firm_periods(versions)]
    changes = [KeyChange(spec, old, changed, rows) for spec, old, rows in zip(tables, stored, new)]
    result = warehouse.replace_keys("cases_firm_history", changes, check_required=False)
    if result is not None and not result.published:
        raise ValueError(f"firm history not published: {[f for f in result.findings if f.failures]}")
    return warehouse.read(CURATED_FIRM_HISTORY) if result or stored[1].parts else firm_periods(versions)


def template_version_history(raw_templates: DataFrame) -> DataFrame:
    """Periods of consecutive versions of each template with an equal name, and where its client-level flag changed.

    Blank and NULL ids are ignored. Of several rows for a version the greatest
    name counts; a NULL version ranks above all others.
    """
    unnumbered = 1 << 31  # above every int version
    usable = raw_templates.where(F.col("templateId").isNotNull() & (F.col("templateId") != ""))
    named = usable.groupBy("templateId", F.coalesce(F.col("version").cast("bigint"), F.lit(unnumbered)).alias("_version")).agg(
        F.max("templateName").alias("templateName")
    )
    periods = change_periods(named, "templateId", "_version", "templateName").withColumn("clientLevel", client_level(F.col("templateName")))
    before = F.lag("clientLevel").over(Window.partitionBy("templateId").orderBy("fromOrder"))
    number = lambda c: F.when(F.col(c) < unnumbered, F.col(c)).cast("int")
    return periods.select(
        "templateId",
        number("fromOrder").alias("fromVersion"),
        number("toOrder").alias("toVersion"),
        "templateName",
        "clientLevel",
        F.coalesce(before != F.col("clientLevel"), F.lit(False)).alias("flagChanged"),
        "isCurrent",
    )
