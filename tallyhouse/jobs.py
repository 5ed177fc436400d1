"""Job entry points: each takes a Spark session and the landing folder and returns a DataFrame.

The landing folder holds one Parquet table per landed source
(``demand_documents``, ``demand_metadata``, ``demand_templates``,
``document_audit``, ``verify_report_rows``, ``verify_fields``).  Jobs whose
purpose is to store a table write it to the warehouse (see
``tallyhouse.sinks.warehouse``) and return what they stored or report.
"""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import adjustments as AD
from tallyhouse.plans import audit as AU
from tallyhouse.plans import cases as CA
from tallyhouse.plans import datasets as DS
from tallyhouse.plans import deidentify as DE
from tallyhouse.plans import disputes as DI
from tallyhouse.operators.merge import merge_by_key
from tallyhouse.plans import history as HI
from tallyhouse.plans import loads as LO
from tallyhouse.plans import prediction as PR
from tallyhouse.plans import reports as RP
from tallyhouse.plans import metadata as ME
from tallyhouse.plans import templates as TE
from tallyhouse.plans import verifications as VE
from tallyhouse.schemas import (
    ANALYTICS_ADJUSTMENTS,
    ANALYTICS_DEIDENTIFIED,
    ANALYTICS_SUMMARY,
    CURATED_ARCHIVED,
    CURATED_UPLOADED,
    CURATED_VERIFICATIONS,
    RAW_AUDIT,
    RAW_CASES,
    RAW_CASE_VERSIONS,
    RAW_LOAD_METRICS,
    RAW_METADATA,
    RAW_METADATA_CURRENT,
    RAW_TEMPLATES,
    RAW_VERIFICATIONS,
    STAGED_UPLOADED,
    TableSpec,
)
from tallyhouse.session import checkpointed, use_utc
from tallyhouse.sinks.table_backup import column_profile, read_backup, write_backup
from tallyhouse.sinks.warehouse import Warehouse, new_run_id
from tallyhouse.sources.landed import capped_rows, read_items, read_source, segment_capped


class Landing:
    """Lazy access to the landed sources of one folder and the raw tables built from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    def cases(self) -> DataFrame:
        return CA.build_cases(self.source("demand_documents"))

    def metadata(self) -> DataFrame:
        return ME.build_metadata(self.source("demand_metadata"))

    def templates(self) -> DataFrame:
        return TE.build_templates(self.source("demand_templates"))

    def audit(self) -> DataFrame:
        return AU.build_audit(read_items(self.spark, self.folder, "document_audit", contains=AU.ARCHIVE_ACTION))

    def uploaded(self) -> DataFrame:
        return DS.demands_uploaded(self.cases(), self.metadata(), self.templates())

    def archived(self) -> DataFrame:
        return DS.demands_archived(self.cases(), self.metadata(), self.templates(), self.audit())


# Builders -------------------------------------------------------------------


def build_cases(spark: SparkSession, landing: str) -> DataFrame:
    """The raw cases table from landed document items."""
    return Landing(spark, landing).cases()


def reject_malformed_documents(spark: SparkSession, landing: str) -> DataFrame:
    """Document items the case builder drops, with the first rule each breaks."""
    return CA.reject_malformed_documents(Landing(spark, landing).source("demand_documents"))


def build_metadata(spark: SparkSession, landing: str) -> DataFrame:
    """The raw metadata table from landed metadata items."""
    return Landing(spark, landing).metadata()


def rejected_metadata(spark: SparkSession, landing: str) -> DataFrame:
    """Metadata items dropped for a bad status-history entry."""
    return ME.rejected_metadata(Landing(spark, landing).source("demand_metadata"))


def build_templates(spark: SparkSession, landing: str) -> DataFrame:
    """The raw templates table from landed template items."""
    return Landing(spark, landing).templates()


def build_audit(spark: SparkSession, landing: str) -> DataFrame:
    """The raw audit table of archive events."""
    return Landing(spark, landing).audit()


def _stored(spark: SparkSession, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Store one raw table as a run of its own; only the loads publish raw tables, all of them together."""
    wh = _warehouse(spark)
    run_id = new_run_id()
    wh.write(spec, df, run_id)
    return wh.stored(spec, run_id)


def build_cases_stored(spark: SparkSession, landing: str) -> DataFrame:
    """The raw cases table, written and read back."""
    return _stored(spark, RAW_CASES, build_cases(spark, landing))


def build_metadata_stored(spark: SparkSession, landing: str) -> DataFrame:
    """The raw metadata table, written and read back."""
    return _stored(spark, RAW_METADATA, build_metadata(spark, landing))


def build_templates_stored(spark: SparkSession, landing: str) -> DataFrame:
    """The raw templates table, written and read back; incomplete rows are kept, with a warning."""
    stored = _stored(spark, RAW_TEMPLATES, build_templates(spark, landing))
    LO.warn_incomplete_templates(stored)
    return stored


def build_audit_stored(spark: SparkSession, landing: str) -> DataFrame:
    """The raw audit table, written and read back."""
    return _stored(spark, RAW_AUDIT, build_audit(spark, landing))


def document_status_times(spark: SparkSession, landing: str) -> DataFrame:
    """Per metadata item and status, the time the status was last recorded."""
    return ME.document_status_times(Landing(spark, landing).source("demand_metadata"))


def archive_time_order_anomalies(spark: SparkSession, landing: str) -> DataFrame:
    """Metadata items whose archive time by list order differs from the latest by time."""
    return ME.archive_time_order_anomalies(Landing(spark, landing).source("demand_metadata"))


# Latest versions and datasets -------------------------------------------------


def latest_case_version(spark: SparkSession, landing: str) -> DataFrame:
    """The current case row of every document."""
    return DS.latest_case_version(Landing(spark, landing).cases())


def latest_template_version(spark: SparkSession, landing: str) -> DataFrame:
    """Current version of each template with its client-level flag."""
    return TE.latest_template_version(Landing(spark, landing).templates())


def latest_archive_event(spark: SparkSession, landing: str) -> DataFrame:
    """Each document's most recent archive event or events."""
    return AU.latest_archive_event(Landing(spark, landing).audit())


def template_eligibility(spark: SparkSession, landing: str) -> DataFrame:
    """Every metadata row classified by its template's eligibility."""
    src = Landing(spark, landing)
    return DS.template_eligibility(src.metadata(), src.templates())


def demands_uploaded(spark: SparkSession, landing: str) -> DataFrame:
    """Latest version of each uploaded, template-eligible demand."""
    return Landing(spark, landing).uploaded()


def demands_archived(spark: SparkSession, landing: str) -> DataFrame:
    """Latest version of each archived, eligible demand with its last archive reason."""
    return Landing(spark, landing).archived()


def demands_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Uploaded and archived demand counts per month and sending firm."""
    src = Landing(spark, landing)
    return DS.demands_summary(src.uploaded(), src.archived())


# Verifications --------------------------------------------------------------


def _report(spark: SparkSession, landing: str) -> tuple[DataFrame, DataFrame]:
    src = Landing(spark, landing)
    return src.source("verify_report_rows"), src.source("verify_fields")


def ingest_verifications_table(spark: SparkSession, landing: str) -> DataFrame:
    """The typed 46-column verification table, one row per requestId (not published)."""
    rows, fields = _report(spark, landing)
    return VE.build_verifications(rows, fields)


def report_field_names(spark: SparkSession, landing: str) -> DataFrame:
    """Each catalog field's column name, report use and name collisions."""
    rows, fields = _report(spark, landing)
    return VE.report_field_names(fields, rows)


def check_report_columns(spark: SparkSession, landing: str) -> DataFrame:
    """Schema drift between the landed report and the verification table."""
    rows, fields = _report(spark, landing)
    return VE.report_column_findings(fields, rows)


def report_repeats(spark: SparkSession, landing: str) -> DataFrame:
    """Requests that appear in more than one landed report row."""
    rows, fields = _report(spark, landing)
    return VE.report_repeats(rows, fields)


def cleaning_null_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Per cleaned verification column, how many non-blank values the cleaning nulled."""
    rows, fields = _report(spark, landing)
    return VE.cleaning_null_counts(rows, fields)


def capped_report_read(spark: SparkSession, landing: str, n: int = 500) -> DataFrame:
    """The first ``n`` landed report rows in (fetchedAt, pageNo, rowNo) order."""
    rows, _ = _report(spark, landing)
    return capped_rows(rows, n, ["fetchedAt", "pageNo", "rowNo"]).select("fetchedAt", "pageNo", "rowNo", "record")


def segment_capped_scan(spark: SparkSession, landing: str, n: int = 1000) -> DataFrame:
    """A debug read of the document source, at most an equal share of ``n`` per scan segment."""
    docs = read_source(spark, landing, "demand_documents")
    return segment_capped(docs, n).select("item", "scanSegment", "landedAt")


# Loads and publishing -------------------------------------------------------


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(use_utc(spark))


def ingest_demands(spark: SparkSession, landing: str) -> DataFrame:
    """Load the four demand sources into raw tables, published together after checks."""
    summary, _ = LO.ingest_demands(spark, LO.DemandSources.read(use_utc(spark), landing), _warehouse(spark))
    return summary


def resume_interrupted_ingest(spark: SparkSession, landing: str) -> DataFrame:
    """Finish an interrupted demand load: abandon the unfinished run and load again."""
    summary, _ = LO.resume_ingest_demands(spark, LO.DemandSources.read(use_utc(spark), landing), _warehouse(spark))
    return summary


def ingest_verifications(spark: SparkSession, landing: str) -> DataFrame:
    """The typed verification table, stored as a run and published when requestId is unique."""
    rows, fields = _report(spark, landing)
    stored, _ = LO.ingest_verifications(spark, rows, fields, _warehouse(spark))
    return stored


def quarantine_demand_load(spark: SparkSession, landing: str) -> DataFrame:
    """Load the demand sources, store every rejected item, and list the documents that lost one."""
    return LO.quarantine_demand_load(spark, LO.DemandSources.read(use_utc(spark), landing), _warehouse(spark))


def reconcile_verification_load(spark: SparkSession, landing: str) -> DataFrame:
    """Load the verification report and account for every landed row, per page."""
    rows, fields = _report(spark, landing)
    LO.ingest_verifications(spark, rows, fields, _warehouse(spark))
    return VE.page_accounts(rows, fields)


def curated_verifications(spark: SparkSession, landing: str) -> DataFrame:
    """The published reporting copy of the verification table; every request kept."""
    rows, fields = _report(spark, landing)
    table = VE.build_verifications(rows, fields)
    stored, _ = LO.publish_dataset(_warehouse(spark), "curated_verifications", CURATED_VERIFICATIONS, table)
    return stored


def demands_uploaded_published(spark: SparkSession, landing: str) -> DataFrame:
    """The uploaded-demands dataset, stored and published when its key is unique."""
    stored, _ = LO.publish_dataset(_warehouse(spark), "demands_uploaded", CURATED_UPLOADED, Landing(spark, landing).uploaded())
    return stored


def demands_archived_published(spark: SparkSession, landing: str) -> DataFrame:
    """The archived-demands dataset, stored; published only when its key is unique."""
    stored, _ = LO.publish_dataset(_warehouse(spark), "demands_archived", CURATED_ARCHIVED, Landing(spark, landing).archived())
    return stored


def demands_summary_published(spark: SparkSession, landing: str) -> DataFrame:
    """The monthly summary, stored and published when (month, sendingFirm) is unique."""
    stored, _ = LO.publish_dataset(_warehouse(spark), "demands_summary", ANALYTICS_SUMMARY, demands_summary(spark, landing))
    return stored


def stored_raw_tables(spark: SparkSession, landing: str) -> list[DataFrame]:
    """The raw cases, metadata, templates and audit tables, written once and read back, without publishing them."""
    wh = _warehouse(spark)
    run_id = new_run_id()
    LO.store_raw_tables(LO.DemandSources.read(use_utc(spark), landing), wh, run_id)
    return [wh.stored(spec, run_id) for spec in (RAW_CASES, RAW_METADATA, RAW_TEMPLATES, RAW_AUDIT)]


def refresh_views(spark: SparkSession, landing: str) -> DataFrame:
    """Recompute and publish the four reporting datasets together; row count per dataset."""
    out, _ = LO.refresh_views(spark, *stored_raw_tables(spark, landing), _verifications(spark, landing), _warehouse(spark))
    return out


def daily_warehouse_run(spark: SparkSession, landing: str) -> DataFrame:
    """The scheduled run: both ingests, then the refresh; row count per published table."""
    return LO.daily_warehouse_run(use_utc(spark), landing, _warehouse(spark))


def validate_and_publish(spark: SparkSession, landing: str) -> DataFrame:
    """Write the five raw tables as a snapshot and publish it only when every check passes."""
    return LO.validate_and_publish(use_utc(spark), landing, _warehouse(spark))


def build_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """The builders' counters, stored and published with the demand load."""
    wh = _warehouse(spark)
    _, result = LO.ingest_demands(spark, LO.DemandSources.read(use_utc(spark), landing), wh)
    return wh.stored(RAW_LOAD_METRICS, result.run_id)


def missing_required_fields(spark: SparkSession, landing: str) -> DataFrame:
    """Built raw rows with NULL required fields."""
    src = Landing(spark, landing)
    return LO.missing_required_fields(src.metadata(), src.templates(), src.audit())


def duplicate_key_findings(spark: SparkSession, landing: str) -> DataFrame:
    """Repeated unique keys in the four reporting datasets."""
    src = Landing(spark, landing)
    rows, fields = _report(spark, landing)
    uploaded, archived = src.uploaded(), src.archived()
    return LO.duplicate_key_findings(
        {
            "demands_uploaded": (uploaded, list(CURATED_UPLOADED.key)),
            "demands_archived": (archived, list(CURATED_ARCHIVED.key)),
            "curated_verifications": (VE.build_verifications(rows, fields), list(CURATED_VERIFICATIONS.key)),
            "demands_summary": (DS.demands_summary(uploaded, archived), list(ANALYTICS_SUMMARY.key)),
        }
    )


# Cut-over point of the earlier snapshot compared by refresh_diff.
DIFF_CUTOVER = "2025-01-01 00:00:00"

# Buckets of tables that are updated by key; so many that one holds a few hundred MB.
KEY_BUCKETS = 64


def refresh_diff(spark: SparkSession, landing: str, cutover: str = DIFF_CUTOVER) -> DataFrame:
    """Documents inserted, deleted or changed between the uploaded dataset as of ``cutover`` and now.

    The earlier snapshot is computed from the source rows landed before the
    cut-over and stored in buckets of documents, without being published. Then
    only the buckets with a changed document are rewritten, and the result is
    published as the current dataset.
    """
    spark = use_utc(spark)
    sources = LO.DemandSources.read(spark, landing)
    before = sources.where(F.col("landedAt") < F.to_timestamp(F.lit(cutover)))

    def uploaded(s: LO.DemandSources) -> DataFrame:
        return DS.demands_uploaded(CA.build_cases(s.documents), ME.build_metadata(s.metadata), TE.build_templates(s.templates))

    wh = _warehouse(spark)
    earlier = new_run_id()
    wh.write(CURATED_UPLOADED, uploaded(before), earlier, KEY_BUCKETS)
    now = new_run_id()
    wh.write(STAGED_UPLOADED, uploaded(sources), now)
    new = wh.stored(STAGED_UPLOADED, now)
    diff = checkpointed(LO.refresh_diff(wh.stored(CURATED_UPLOADED, earlier), new))
    LO.apply_diff(wh, earlier, KEY_BUCKETS, new, diff)
    wh.discard(STAGED_UPLOADED, now)
    return diff


def invoice_adjustments(spark: SparkSession, landing: str) -> DataFrame:
    """Per month and firm, the counts invoiced when the month closed and their change since, stored as an analytics table."""
    sources = LO.DemandSources.read(use_utc(spark), landing)
    found = AD.invoice_adjustments(sources.documents, sources.metadata, sources.templates, sources.audit)
    stored, _ = LO.publish_dataset(_warehouse(spark), "invoice_adjustments", ANALYTICS_ADJUSTMENTS, found)
    return stored


def import_backfill(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Import the documents that firms handed in afterwards, and show which monthly firm counts this changes.

    The landing's demand items are loaded first.  Without a warehouse to import
    into, a new one below the exports folder holds the result, as a preview.
    """
    wh = warehouse or Warehouse(spark, f"{_warehouse(spark).root}/exports/import_backfill/run={new_run_id()}")
    src = Landing(spark, landing)
    return LO.load_and_import(spark, LO.DemandSources.read(src.spark, landing), src.source("backfill_documents"), src.source("backfill_metadata"), wh)


def backup_raw_tables(spark: SparkSession, landing: str) -> DataFrame:
    """Back up the five raw tables as CSV files, restore them from the files, and profile what came back."""
    names = {"cases": RAW_CASES, "metadata": RAW_METADATA, "templates": RAW_TEMPLATES, "audit": RAW_AUDIT, "verifications": RAW_VERIFICATIONS}
    path = f"{_warehouse(spark).root}/exports/backup/run={new_run_id()}"
    tables = [*stored_raw_tables(spark, landing), _verifications(spark, landing)]
    profiles = []
    for (name, spec), table in zip(names.items(), tables):
        write_backup(table, f"{path}/{name}")
        profiles.append(column_profile(read_backup(spark, f"{path}/{name}", spec.schema), name))
    return functools.reduce(DataFrame.unionByName, profiles)


DEIDENTIFY_SECRET = "TALLYHOUSE_DEIDENTIFY_SECRET"


def deidentify_demands(spark: SparkSession, landing: str) -> DataFrame:
    """The uploaded demands for analysts, without anything that identifies a client.

    The secret comes from the environment variable TALLYHOUSE_DEIDENTIFY_SECRET;
    without it, every run gives tokens of its own.
    """
    secret = os.environ.get(DEIDENTIFY_SECRET, "").encode()
    found = DE.deidentified(Landing(spark, landing).uploaded(), secret)
    stored, _ = LO.publish_dataset(_warehouse(spark), "deidentify_demands", ANALYTICS_DEIDENTIFIED, found)
    return stored


def export_csv(spark: SparkSession, landing: str) -> DataFrame:
    """The uploaded-demands dataset exported as CSV under the warehouse's export folder, read back."""
    wh = _warehouse(spark)
    path = f"{wh.root}/exports/demands_uploaded/run={new_run_id()}"
    return LO.export_csv(spark, Landing(spark, landing).uploaded(), path)


# Reports --------------------------------------------------------------------


def _verifications(spark: SparkSession, landing: str) -> DataFrame:
    rows, fields = _report(spark, landing)
    return VE.build_verifications(rows, fields)


def firm_monthly_funnel(spark: SparkSession, landing: str) -> DataFrame:
    """Per firm and month: uploaded, acknowledged and archived documents."""
    src = Landing(spark, landing)
    return RP.firm_monthly_funnel(src.cases(), src.metadata())


def time_to_archive_by_firm(spark: SparkSession, landing: str) -> DataFrame:
    """Per firm: count, mean, exact median and maximum days from upload to archive."""
    src = Landing(spark, landing)
    return RP.time_to_archive_by_firm(src.uploaded(), src.archived())


def approx_archive_delay_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Per firm: approximate median and 90th percentile of days to archive."""
    src = Landing(spark, landing)
    return RP.approx_archive_delay_quantiles(src.uploaded(), src.archived())


def carrier_monthly_volume(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly demands per carrier with distinct firms and claims."""
    return RP.carrier_monthly_volume(Landing(spark, landing).uploaded())


def archive_reason_breakdown(spark: SparkSession, landing: str) -> DataFrame:
    """Archived demands by month and archive reason."""
    return RP.archive_reason_breakdown(Landing(spark, landing).archived())


def template_usage(spark: SparkSession, landing: str) -> DataFrame:
    """Uploaded documents per template with its client-level flag."""
    src = Landing(spark, landing)
    return RP.template_usage(src.metadata(), src.templates())


def verification_turnaround(spark: SparkSession, landing: str) -> DataFrame:
    """Per firm and month: reportable requests, closures and hours open."""
    return RP.verification_turnaround(_verifications(spark, landing))


def firm_monthly_billing(spark: SparkSession, landing: str) -> DataFrame:
    """Invoice basis per firm and month."""
    src = Landing(spark, landing)
    summary = DS.demands_summary(src.uploaded(), src.archived())
    return RP.firm_monthly_billing(summary, RP.verification_turnaround(_verifications(spark, landing)))


def claim_cross_reference(spark: SparkSession, landing: str) -> DataFrame:
    """Uploaded demands matched to verification requests for the same claim."""
    return RP.claim_cross_reference(Landing(spark, landing).uploaded(), _verifications(spark, landing))


def duplicate_demand_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Documents linked by shared claim numbers or matter ids, grouped transitively."""
    return RP.duplicate_demand_groups(Landing(spark, landing).cases())


def firm_spelling_variants(spark: SparkSession, landing: str) -> DataFrame:
    """Firm names stored in several spellings."""
    return RP.firm_spelling_variants(Landing(spark, landing).cases(), _verifications(spark, landing))


def approx_distinct_claims_by_carrier(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate distinct claims per carrier."""
    return RP.approx_distinct_claims_by_carrier(Landing(spark, landing).cases())


def approx_verify_time_percentiles(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate median and 95th percentile of verification hours open per carrier."""
    return RP.approx_verify_time_percentiles(_verifications(spark, landing))


def top_firms_by_month(spark: SparkSession, landing: str) -> DataFrame:
    """The five firms with the most uploaded demands each month."""
    return RP.top_firms_by_month(Landing(spark, landing).uploaded())


def unmatched_documents(spark: SparkSession, landing: str) -> DataFrame:
    """Documents found in only one of the case and metadata tables."""
    src = Landing(spark, landing)
    return RP.unmatched_documents(src.cases(), src.metadata())


def late_arrivals_report(spark: SparkSession, landing: str) -> DataFrame:
    """Items landed more than 30 days after their event time, per source and landing month."""
    src = Landing(spark, landing)
    return RP.late_arrivals_report(
        {
            "documents": src.source("demand_documents"),
            "metadata": src.source("demand_metadata"),
            "audit": src.source("document_audit"),
        }
    )


def archive_state_mismatch(spark: SparkSession, landing: str) -> DataFrame:
    """Documents whose archive state differs between status history and audit log."""
    src = Landing(spark, landing)
    return RP.archive_state_mismatch(src.metadata(), src.audit())


def firm_case_managers(spark: SparkSession, landing: str) -> DataFrame:
    """Case managers seen on each firm's current demands."""
    return RP.firm_case_managers(Landing(spark, landing).cases())


def open_demand_aging(spark: SparkSession, landing: str) -> DataFrame:
    """Backlog of open uploaded demands per firm and age bucket."""
    return RP.open_demand_aging(Landing(spark, landing).uploaded())


def carrier_receipt_lag(spark: SparkSession, landing: str) -> DataFrame:
    """Per carrier: count, exact median and maximum hours from upload to receipt."""
    src = Landing(spark, landing)
    return RP.carrier_receipt_lag(src.cases(), src.metadata())


def verification_status_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly verification requests by request and coverage status."""
    return RP.verification_status_summary(_verifications(spark, landing))


def predict_claim_days_to_close(spark: SparkSession, landing: str) -> DataFrame:
    """Predicted days-to-close for open verification requests, from a model trained on closed ones."""
    return PR.predict_claim_days_to_close(_verifications(spark, landing))


def reopened_archived_demands(spark: SparkSession, landing: str) -> DataFrame:
    """Demands that count as archived although they were reopened afterwards."""
    src = Landing(spark, landing)
    reopenings = DI.reopening_times(src.source("document_audit"), src.source("demand_metadata"))
    return DI.reopened_archived_demands(src.archived(), src.audit(), reopenings)


def duplicate_uploads_across_firms(spark: SparkSession, landing: str) -> DataFrame:
    """Uploads, documents handed in afterwards included, whose claim several firms uploaded in one month."""
    src = Landing(spark, landing)
    both = lambda name: src.source(f"demand_{name}").select("item", "landedAt").unionByName(src.source(f"backfill_{name}"))
    uploaded = DS.demands_uploaded(CA.build_cases(both("documents")), ME.build_metadata(both("metadata")), src.templates())
    return DI.duplicate_uploads_across_firms(uploaded)


def template_version_history(spark: SparkSession, landing: str) -> DataFrame:
    """Change periods of each template's name and client-level flag."""
    return HI.template_version_history(Landing(spark, landing).templates())


# Keyed merges and history ---------------------------------------------------


def _own_warehouse(spark: SparkSession, landing: str) -> Warehouse:
    """The tables that are kept for this landing folder alone."""
    root = _warehouse(spark).root
    return Warehouse(spark, f"{root}/landings/{hashlib.sha256(landing.rstrip('/').encode()).hexdigest()[:16]}")


def _merge_and_publish(spark: SparkSession, landing: str, job: str, spec, updates: DataFrame) -> DataFrame:
    """Merge updates into the table kept for this landing folder."""
    wh = _own_warehouse(spark, landing)
    try:
        stored = wh.read(spec)
    except LookupError:
        stored = spark.createDataFrame([], spec.schema)
    merged = merge_by_key(stored, updates, list(spec.key))
    out, _ = LO.publish_dataset(wh, job, spec, merged)
    return out


def merge_document_versions(spark: SparkSession, landing: str) -> DataFrame:
    """One case row per (documentId, version), merged into the stored table; later corrections win."""
    updates = HI.latest_document_versions(Landing(spark, landing).source("demand_documents"))
    return _merge_and_publish(spark, landing, "merge_document_versions", RAW_CASE_VERSIONS, updates)


def upsert_metadata_by_document(spark: SparkSession, landing: str) -> DataFrame:
    """One current metadata row per document, merged into the stored table."""
    updates = HI.latest_metadata_by_document(Landing(spark, landing).source("demand_metadata"))
    return _merge_and_publish(spark, landing, "upsert_metadata_by_document", RAW_METADATA_CURRENT, updates)


def upsert_verifications(spark: SparkSession, landing: str) -> DataFrame:
    """Fetched report rows merged into the stored verification table by requestId.

    Merging fetches one after another in fetch order leaves each request's row
    from its latest fetch, so all fetches are reduced per request in one pass
    and merged once; stored requests absent from the fetches stay.
    """
    return _merge_and_publish(spark, landing, "upsert_verifications", RAW_VERIFICATIONS, _verifications(spark, landing))


def cases_firm_history(spark: SparkSession, landing: str) -> DataFrame:
    """Periods of consecutive versions per document sent by the same firm, kept as a history table.

    Versions that landed since the last call are spliced into the stored periods.
    """
    return HI.maintain_firm_history(_own_warehouse(spark, landing), Landing(spark, landing).cases(), KEY_BUCKETS)
