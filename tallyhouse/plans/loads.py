"""Loads: the ingests, the dataset refresh and the scheduled daily run.

Each load writes its tables as one warehouse run and publishes them together
only when the run's checks pass (see ``tallyhouse.sinks.warehouse``).
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.diff import keyed_diff
from tallyhouse.operators.quality import duplicate_keys, missing_any, required_field_findings
from tallyhouse.plans import audit as AU
from tallyhouse.plans import cases as CA
from tallyhouse.plans import datasets as DS
from tallyhouse.plans import imports as IM
from tallyhouse.plans import metadata as ME
from tallyhouse.plans import quarantine as QU
from tallyhouse.plans import templates as TE
from tallyhouse.plans import verifications as VE
from tallyhouse.schemas import (
    ANALYTICS_SUMMARY,
    CURATED_ARCHIVED,
    CURATED_UPLOADED,
    CURATED_VERIFICATIONS,
    RAW_AUDIT,
    RAW_CASES,
    RAW_LOAD_COUNTS,
    RAW_LOAD_METRICS,
    RAW_METADATA,
    RAW_REJECTED_ITEMS,
    RAW_TEMPLATES,
    RAW_VERIFICATIONS,
    STAGED_DOCUMENTS,
    STAGED_METADATA,
    TableSpec,
)
from tallyhouse.sinks.csv_export import read_csv, write_csv
from tallyhouse.sinks.warehouse import Buckets, Finding, KeyChange, RunResult, Warehouse
from tallyhouse.sources.landed import read_items, read_source

log = logging.getLogger(__name__)

INGEST_DEMANDS = "ingest_demands"
INGEST_VERIFICATIONS = "ingest_verifications"
REFRESH_VIEWS = "refresh_views"

DEMAND_LOAD = [RAW_CASES, RAW_METADATA, RAW_TEMPLATES, RAW_AUDIT, RAW_REJECTED_ITEMS, RAW_LOAD_METRICS, RAW_LOAD_COUNTS]


@dataclass
class DemandSources:
    """The four landed demand item sources."""

    documents: DataFrame
    metadata: DataFrame
    templates: DataFrame
    audit: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, landing: str) -> "DemandSources":
        return cls(
            read_source(spark, landing, "demand_documents"),
            read_source(spark, landing, "demand_metadata"),
            read_source(spark, landing, "demand_templates"),
            read_items(spark, landing, "document_audit", contains=AU.ARCHIVE_ACTION),
        )

    def where(self, cond: Column) -> "DemandSources":
        return DemandSources(*(df.where(cond) for df in (self.documents, self.metadata, self.templates, self.audit)))


def warn_incomplete_templates(templates: DataFrame) -> int:
    """Log how many template rows lack a required column, and return it."""
    count = templates.where(missing_any(RAW_TEMPLATES.required)).count()
    if count:
        log.warning("%d template rows lack one of %s", count, ", ".join(RAW_TEMPLATES.required))
    return count


def store_raw_tables(sources: DemandSources, warehouse: Warehouse, run_id: str) -> tuple[dict[str, int], dict[str, int]]:
    """Parse each source once and write the raw tables, the rejected items and the metrics of a run.

    Returns the rows written per table and the metrics; nothing is published yet.
    """
    warehouse.write(STAGED_DOCUMENTS, QU.classified_items(documents=sources.documents), run_id)
    warehouse.write(STAGED_METADATA, QU.classified_items(metadata=sources.metadata), run_id)
    documents, metadata = warehouse.stored(STAGED_DOCUMENTS, run_id), warehouse.stored(STAGED_METADATA, run_id)
    accepted = F.col("reason").isNull()
    audit = AU.classify_audit(sources.audit)
    no_payload = Observation()
    built = {
        spec.qualified: warehouse.write(spec, df, run_id)
        for spec, df in [
            (RAW_CASES, documents.where(accepted)),
            (RAW_METADATA, metadata.where(accepted)),
            (RAW_TEMPLATES, TE.build_templates(sources.templates)),
            (RAW_AUDIT, audit.observe(no_payload, F.count_if(~F.col("_payload")).alias("rows"))),
            (RAW_REJECTED_ITEMS, QU.rejected_items(documents, metadata)),
        ]
    }
    histories = metadata.agg(
        F.count_if(~accepted).alias("rejected"), *[F.coalesce(F.sum(F.when(accepted, F.col(c))), F.lit(0)).alias(c) for c in ("receipts", "archives")]
    ).first()
    metrics = {
        "cases_accepted": built["raw.cases"],
        "cases_rejected": built["raw.rejected_items"] - histories.rejected,
        "metadata_accepted": built["raw.metadata"],
        "metadata_rejected": histories.rejected,
        "metadata_receipt_entries": histories.receipts,
        "metadata_archive_entries": histories.archives,
        "templates_rows": built["raw.templates"],
        "templates_incomplete": warn_incomplete_templates(warehouse.stored(RAW_TEMPLATES, run_id)),
        "audit_rows": built["raw.audit"],
        "audit_missing_payload": no_payload.get["rows"],
    }
    rows = warehouse.spark.createDataFrame(list(metrics.items()), RAW_LOAD_METRICS.schema)
    built[RAW_LOAD_METRICS.qualified] = warehouse.write(RAW_LOAD_METRICS, rows, run_id)
    warehouse.discard(STAGED_DOCUMENTS, run_id)
    warehouse.discard(STAGED_METADATA, run_id)
    return built, metrics


def ingest_demands(spark: SparkSession, sources: DemandSources, warehouse: Warehouse) -> tuple[DataFrame, RunResult]:
    """Build the four raw demand tables and publish them together after count, content and required-field checks.

    Rejected items are stored with the same run, whole and with their reason,
    and so are the builders' metrics and the counts of items read, rows loaded
    and rows rejected per table. Returns these counts and the run's outcome.
    """
    run_id = warehouse.begin(INGEST_DEMANDS)
    built, metrics = store_raw_tables(sources, warehouse, run_id)
    rows = []
    for name in ("cases", "metadata", "templates", "audit"):
        loaded, dropped = built[f"raw.{name}"], metrics.get(f"{name}_rejected", 0)
        rows.append((name, loaded + dropped, loaded, dropped))
    summary = spark.createDataFrame(rows, RAW_LOAD_COUNTS.schema)
    built[RAW_LOAD_COUNTS.qualified] = warehouse.write(RAW_LOAD_COUNTS, summary, run_id)
    result = warehouse.finish(INGEST_DEMANDS, run_id, DEMAND_LOAD, built)
    if not result.published:
        log.warning("demand ingest %s refused: %s", result.run_id, [f for f in result.findings if f.failures])
    return summary, result


def quarantine_demand_load(spark: SparkSession, sources: DemandSources, warehouse: Warehouse) -> DataFrame:
    """Load the demand items, and list the documents that lost an item to the quarantine, with what reporting shows instead."""
    _, result = ingest_demands(spark, sources, warehouse)
    stored = [warehouse.stored(spec, result.run_id) for spec in (RAW_REJECTED_ITEMS, RAW_CASES, RAW_METADATA)]
    return QU.affected_documents(*stored)


def resume_ingest_demands(spark: SparkSession, sources: DemandSources, warehouse: Warehouse) -> tuple[DataFrame, RunResult]:
    """Restart the demand load after an interruption.

    A dead run (started, without an outcome, its lease run out) is marked
    abandoned; its partial folders were never published, so readers never saw
    them.  A load that is still running is left alone.  The load then runs again
    from the sources as a new run.
    """
    for run_id in warehouse.dead_runs(INGEST_DEMANDS):
        log.warning("abandoning unfinished demand ingest run %s", run_id)
        warehouse.log_run(run_id, INGEST_DEMANDS, "abandoned")
    return ingest_demands(spark, sources, warehouse)


def ingest_verifications(
    spark: SparkSession, report_rows: DataFrame, fields: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, RunResult]:
    """Build the verification table and publish it when requestId is unique and every landed request has its row."""
    run_id = warehouse.begin(INGEST_VERIFICATIONS)
    name = RAW_VERIFICATIONS.qualified
    built = {name: warehouse.write(RAW_VERIFICATIONS, VE.build_verifications(report_rows, fields), run_id)}
    landed = VE.distinct_requests(report_rows, fields)
    lost = Finding(name, "distinct_requests", abs(landed - warehouse.stored(RAW_VERIFICATIONS, run_id).count()))
    result = warehouse.finish(INGEST_VERIFICATIONS, run_id, [RAW_VERIFICATIONS], built, findings=(lost,))
    if not result.published:
        log.warning("verification ingest %s refused: %s", run_id, [f for f in result.findings if f.failures])
    return warehouse.stored(RAW_VERIFICATIONS, run_id), result


DEMAND_DATASETS = [CURATED_UPLOADED, CURATED_ARCHIVED, ANALYTICS_SUMMARY]


def write_demand_datasets(
    cases: DataFrame, metadata: DataFrame, templates: DataFrame, audit: DataFrame, warehouse: Warehouse, run_id: str
) -> dict[str, int]:
    """Write the uploaded, archived and summary datasets of a run; returns the rows of each.

    The summary is computed from the two stored datasets, so they are not recomputed.
    """
    built = {CURATED_UPLOADED.qualified: warehouse.write(CURATED_UPLOADED, DS.demands_uploaded(cases, metadata, templates), run_id)}
    built[CURATED_ARCHIVED.qualified] = warehouse.write(CURATED_ARCHIVED, DS.demands_archived(cases, metadata, templates, audit), run_id)
    summary = DS.demands_summary(warehouse.stored(CURATED_UPLOADED, run_id), warehouse.stored(CURATED_ARCHIVED, run_id))
    return built | {ANALYTICS_SUMMARY.qualified: warehouse.write(ANALYTICS_SUMMARY, summary, run_id)}


def refresh_views(
    spark: SparkSession,
    cases: DataFrame,
    metadata: DataFrame,
    templates: DataFrame,
    audit: DataFrame,
    verifications: DataFrame,
    warehouse: Warehouse,
) -> tuple[DataFrame, RunResult]:
    """Recompute the four reporting datasets and publish them together, refusing on a repeated unique key."""
    run_id = warehouse.begin(REFRESH_VIEWS)
    built = write_demand_datasets(cases, metadata, templates, audit, warehouse, run_id)
    built[CURATED_VERIFICATIONS.qualified] = warehouse.write(CURATED_VERIFICATIONS, verifications, run_id)
    names = {spec: spec.name for spec in DEMAND_DATASETS} | {CURATED_VERIFICATIONS: "curated_verifications"}
    result = warehouse.finish(REFRESH_VIEWS, run_id, list(names), built, check_required=False)
    return spark.createDataFrame([(name, built[spec.qualified]) for spec, name in names.items()], "viewName string, rowCount bigint"), result


def load_and_import(spark: SparkSession, sources: DemandSources, documents: DataFrame, metadata: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the demand items and their datasets, then import further items; returns the monthly firm counts these change."""
    _, result = ingest_demands(spark, sources, warehouse)
    if result.published:
        run_id = warehouse.begin(REFRESH_VIEWS)
        tables = (IM.with_imports(warehouse, RAW_CASES), IM.with_imports(warehouse, RAW_METADATA), warehouse.read(RAW_TEMPLATES), warehouse.read(RAW_AUDIT))
        built = write_demand_datasets(*tables, warehouse, run_id)
        result = warehouse.finish(REFRESH_VIEWS, run_id, DEMAND_DATASETS, built, check_required=False)
    if not result.published:
        raise RuntimeError(f"nothing imported, as the load before it was refused: {[f for f in result.findings if f.failures]}")
    changes, _ = IM.import_items(warehouse, documents, metadata)
    return changes


def publish_dataset(warehouse: Warehouse, job: str, spec: TableSpec, df: DataFrame) -> tuple[DataFrame, RunResult]:
    """Store one dataset as a run, publish it when its unique key holds, and return the stored rows."""
    result = warehouse.run(job, [(spec, df)], check_required=False)
    if not result.published:
        log.warning("%s run %s not published: %s", spec.qualified, result.run_id, [f for f in result.findings if f.failures])
    return warehouse.stored(spec, result.run_id), result


def with_retries(step: Callable[[], tuple[DataFrame, RunResult]], retries: int = 3, pause: float = 2.0):
    """Run a load step, retrying a step that raises up to ``retries`` times with doubling pauses.

    A step whose checks refuse the publish is not retried: the same input gives
    the same verdict.  Returns None when every attempt raised.
    """
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            log.exception("load step failed (attempt %d of %d)", attempt + 1, retries + 1)
            if attempt == retries:
                return None
            time.sleep(pause * (2**attempt))
    return None


DAILY_TABLES = [
    RAW_CASES,
    RAW_METADATA,
    RAW_TEMPLATES,
    RAW_AUDIT,
    RAW_VERIFICATIONS,
    CURATED_UPLOADED,
    CURATED_ARCHIVED,
    CURATED_VERIFICATIONS,
    ANALYTICS_SUMMARY,
]


def daily_warehouse_run(spark: SparkSession, landing: str, warehouse: Warehouse, retries: int = 3) -> DataFrame:
    """Both ingests, then the refresh from the published raw tables once both succeeded.

    Returns one row per published table with its row count.
    """
    demands = with_retries(lambda: ingest_demands(spark, DemandSources.read(spark, landing), warehouse), retries)
    verifications = with_retries(
        lambda: ingest_verifications(
            spark, read_source(spark, landing, "verify_report_rows"), read_source(spark, landing, "verify_fields"), warehouse
        ),
        retries,
    )
    if demands and demands[1].published and verifications and verifications[1].published:
        with_retries(
            lambda: refresh_views(
                spark,
                IM.with_imports(warehouse, RAW_CASES),
                IM.with_imports(warehouse, RAW_METADATA),
                warehouse.read(RAW_TEMPLATES),
                warehouse.read(RAW_AUDIT),
                warehouse.read(RAW_VERIFICATIONS),
                warehouse,
            ),
            retries,
        )
    else:
        log.warning("refresh skipped: an ingest did not publish")
    rows = []
    for spec in DAILY_TABLES:
        found = warehouse.current(spec)
        if found is not None:
            rows.append((spec.qualified, found[1]))
    return spark.createDataFrame(rows, "tableName string, rowCount bigint")


def validate_and_publish(spark: SparkSession, landing: str, warehouse: Warehouse) -> DataFrame:
    """Write the five raw tables as one snapshot, check it, and publish it only when every check passes."""
    sources = DemandSources.read(spark, landing)
    tables = [
        (RAW_CASES, CA.build_cases(sources.documents)),
        (RAW_METADATA, ME.build_metadata(sources.metadata)),
        (RAW_TEMPLATES, TE.build_templates(sources.templates)),
        (RAW_AUDIT, AU.build_audit(sources.audit)),
        (
            RAW_VERIFICATIONS,
            VE.build_verifications(read_source(spark, landing, "verify_report_rows"), read_source(spark, landing, "verify_fields")),
        ),
    ]
    result = warehouse.run("validate_and_publish", tables)
    # Everything that can refuse the publish counts in one of the three checks returned.
    named = {"content": "row_count", "not_emptied": "row_count"}
    failures: dict[tuple[str, str], int] = {}
    for f in result.findings:
        key = (f.table.split(".", 1)[1], named.get(f.check, f.check))
        failures[key] = max(failures.get(key, 0), f.failures)
    rows = [(*key, count, result.published) for key, count in failures.items()]
    return spark.createDataFrame(rows, "tableName string, checkName string, failures bigint, published boolean")


def missing_required_fields(metadata: DataFrame, templates: DataFrame, audit: DataFrame) -> DataFrame:
    """Built raw rows with a NULL required column, one finding per row."""
    return (
        required_field_findings(metadata, "metadata", "documentId", list(RAW_METADATA.required))
        .unionByName(required_field_findings(templates, "templates", "templateId", list(RAW_TEMPLATES.required)))
        .unionByName(required_field_findings(audit, "audit", "auditRecordId", list(RAW_AUDIT.required)))
    )


def _key_text(df: DataFrame, keys: list[str]) -> Column:
    parts = []
    for k in keys:
        if isinstance(df.schema[k].dataType, (T.TimestampType, T.TimestampNTZType)):
            parts.append(F.date_format(F.col(k), "yyyy-MM-dd HH:mm:ss"))
        else:
            parts.append(F.col(k).cast("string"))
    return F.concat_ws("|", *parts)


def duplicate_key_findings(datasets: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Repeated unique-key values of each dataset, keys containing a NULL ignored."""
    out = None
    for name, (df, keys) in datasets.items():
        dupes = duplicate_keys(df, keys)
        found = dupes.select(F.lit(name).alias("tableName"), _key_text(df, keys).alias("keyText"), F.col("occurrences").cast("bigint"))
        out = found if out is None else out.unionByName(found)
    return out


def refresh_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keyed difference of two uploaded-demands snapshots."""
    return keyed_diff(old, new, list(CURATED_UPLOADED.key))


def apply_diff(warehouse: Warehouse, earlier: str, buckets: int, new: DataFrame, diff: DataFrame) -> None:
    """Publish the uploaded-demands dataset of run ``earlier``, brought up to date.

    Only buckets with a document in ``diff`` are rewritten.
    """
    stored = warehouse.stored_buckets(CURATED_UPLOADED, earlier, buckets)
    changed = diff.select(CURATED_UPLOADED.key[0]).distinct()
    change = KeyChange(CURATED_UPLOADED, stored, changed, new)
    result = warehouse.replace_keys("demands_uploaded", [change], check_required=False)
    if result is None:  # the earlier dataset is still right
        name = CURATED_UPLOADED.qualified
        warehouse.publish(earlier, [CURATED_UPLOADED], {name: stored.rows}, {name: Buckets(buckets)})
    elif not result.published:
        log.warning("uploaded demands not published: %s", [f for f in result.findings if f.failures])


def export_csv(spark: SparkSession, uploaded: DataFrame, path: str) -> DataFrame:
    """Export the uploaded-demands dataset as CSV files and return them read back as text."""
    write_csv(uploaded, path)
    return read_csv(spark, path, uploaded.columns)
