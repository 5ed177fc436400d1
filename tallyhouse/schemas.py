"""Table schemas of the warehouse, with their keys and required columns.

Three layers: ``raw`` holds the typed tables built from landed items,
``curated`` the per-document datasets and the verification copy, and
``analytics`` the monthly summary.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Landed sources as they arrive: one JSON item (or report record) per row.
LANDED = {
    "demand_documents": "item string, scanSegment int, landedAt timestamp",
    "demand_metadata": "item string, landedAt timestamp",
    "demand_templates": "item string, landedAt timestamp",
    "document_audit": "item string, scanSegment int, landedAt timestamp",
    "backfill_documents": "item string, landedAt timestamp",
    "backfill_metadata": "item string, landedAt timestamp",
    "verify_report_rows": "fetchedAt timestamp, pageNo int, rowNo int, record string",
    "verify_fields": "id bigint, label string, fieldType string",
}

CASES = T.StructType(
    [
        T.StructField("documentId", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("matterTechId", T.StringType()),
        T.StructField("matterName", T.StringType()),
        T.StructField("claimCoverage", T.StringType()),
        T.StructField("claimNumber", T.StringType()),
        T.StructField("lossState", T.StringType()),
        T.StructField("sendingFirm", T.StringType()),
        T.StructField("recipientCarrier", T.StringType()),
        T.StructField("assignedAttorney", T.StringType()),
        T.StructField("assignedCaseCollaborator", T.ArrayType(T.StringType())),
        T.StructField("assignedCaseManager", T.StringType()),
        T.StructField("clientId", T.StringType()),
        T.StructField("clientName", T.StringType()),
        T.StructField("matterId", T.StringType()),
        T.StructField("relatedInsuranceId", T.StringType()),
    ]
)

METADATA = T.StructType(
    [
        T.StructField("documentType", T.StringType()),
        T.StructField("documentId", T.StringType()),
        T.StructField("receiptAckTimeStamp", T.LongType()),
        T.StructField("demandIsDeliverable", T.BooleanType()),
        T.StructField("demandTemplateId", T.StringType()),
        T.StructField("demandTemplatePinnedVersion", T.StringType()),
        T.StructField("demandUploadedTimeStamp", T.LongType()),
        T.StructField("demandArchivedTimeStamp", T.LongType()),
    ]
)

TEMPLATES = T.StructType(
    [
        T.StructField("templateId", T.StringType()),
        T.StructField("templateName", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("defaultDemandConfig", T.StringType()),
    ]
)

AUDIT = T.StructType(
    [
        T.StructField("auditRecordId", T.StringType()),
        T.StructField("documentId", T.StringType()),
        T.StructField("createdTs", T.LongType()),
        T.StructField("actionType", T.StringType()),
        T.StructField("lastArchiveReason", T.StringType()),
        T.StructField("lastArchiveComment", T.StringType()),
    ]
)

_TS = T.TimestampNTZType()
_D = T.DateType()
_S = T.StringType()
_F = T.DoubleType()
_B = T.BooleanType()

# The 46 columns of the verification table, in table order.
VERIFICATIONS = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in [
            ("requestCreatedDatetime", _TS),
            ("biPerPersonLimit", _F),
            ("accidentState", _S),
            ("biPerOccurrenceLimit", _F),
            ("pdLimit", _F),
            ("propertyAdjusterName", _S),
            ("numberOfClaimants", _F),
            ("requestType", _S),
            ("claimSetUpStatus", _S),
            ("claimSetUpAssignee", _S),
            ("liabilityStatus", _S),
            ("verifyAdjusterName", _S),
            ("verifyRequestStatus", _S),
            ("firmName", _S),
            ("verifyStartDatetime", _TS),
            ("claimSetUpStartDate", _D),
            ("umPerPersonLimits", _F),
            ("claimSetUpCloseDate", _D),
            ("reportingCarrier", _S),
            ("reportingPolicyNumber", _S),
            ("reportingInsured", _S),
            ("reportingClaimNumber", _S),
            ("requestStatus", _S),
            ("umStacking", _S),
            ("customerCloseDatetime", _TS),
            ("dateOfLoss", _D),
            ("excludeFromReporting", _B),
            ("duplicateexclusionComments", _S),
            ("duplicateRequest", _B),
            ("verifyCloseDatetimeOveride", _TS),
            ("requestId", T.IntegerType()),
            ("firmContactName", _S),
            ("createdPreviousBusinessDay", _B),
            ("claimDaysToClose", _F),
            ("injuryAdjusterName", _S),
            ("verifyCloseDatetime", _TS),
            ("verifyTimeOpen", _F),
            ("verifyAssignee", _S),
            ("documentationStatus", _S),
            ("numberOfAttempts", _F),
            ("numberOfAttemptedCalls", _F),
            ("numberOfAttemptedEmails", _F),
            ("coverageStatus", _S),
            ("clientNames", _S),
            ("umPerOccurrenceLimit", _F),
            ("coverage", _S),
        ]
    ]
)

# Money columns of the verification table, cleaned of '$' and ','.
MONEY_COLUMNS = ["biPerPersonLimit", "biPerOccurrenceLimit", "pdLimit", "umPerPersonLimits", "umPerOccurrenceLimit"]
# User-valued verification columns, stored as JSON text.
USER_COLUMNS = ["claimSetUpAssignee"]

DEMANDS_UPLOADED = T.StructType(
    [
        T.StructField("sendingFirm", _S),
        T.StructField("precedentDocumentId", _S),
        T.StructField("demandUploadedDate", T.TimestampType()),
        T.StructField("demandArchivedDate", T.TimestampType()),
        T.StructField("matterName", _S),
        T.StructField("clientName", _S),
        T.StructField("recipientCarrier", _S),
        T.StructField("claimNumber", _S),
        T.StructField("claimCoverage", _S),
        T.StructField("lossState", _S),
        T.StructField("assignedCaseManager", _S),
        T.StructField("matterClientId", _S),
        T.StructField("assignedAttorney", _S),
        T.StructField("assignedCaseCollaborator", T.ArrayType(_S)),
    ]
)

DEMANDS_ARCHIVED = T.StructType(
    [
        T.StructField("demandArchivedDate", T.TimestampType()),
        T.StructField("precedentDocumentId", _S),
        T.StructField("sendingFirm", _S),
        T.StructField("matterName", _S),
        T.StructField("clientName", _S),
        T.StructField("recipientCarrier", _S),
        T.StructField("claimNumber", _S),
        T.StructField("claimCoverage", _S),
        T.StructField("lossState", _S),
        T.StructField("assignedAttorney", _S),
        T.StructField("assignedCaseManager", _S),
        T.StructField("lastArchiveReason", _S),
        T.StructField("lastArchiveComment", _S),
    ]
)

DEMANDS_SUMMARY = T.StructType(
    [
        T.StructField("month", _S),
        T.StructField("sendingFirm", _S),
        T.StructField("uploaded", T.LongType()),
        T.StructField("archived", T.LongType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its layer, name, schema, unique key, required columns, and whether it may become empty."""

    layer: str
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default=())
    may_be_empty: bool = False

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"


RAW_CASES = TableSpec("raw", "cases", CASES)
RAW_METADATA = TableSpec("raw", "metadata", METADATA, required=("documentType", "documentId"))
RAW_TEMPLATES = TableSpec("raw", "templates", TEMPLATES, required=("templateId", "templateName", "version"))
RAW_AUDIT = TableSpec("raw", "audit", AUDIT, required=("auditRecordId", "documentId"))
RAW_VERIFICATIONS = TableSpec("raw", "verifications", VERIFICATIONS, key=("requestId",), required=("requestId",))
CURATED_UPLOADED = TableSpec(
    "curated", "demands_uploaded", DEMANDS_UPLOADED, key=("precedentDocumentId", "demandUploadedDate")
)
STAGED_UPLOADED = TableSpec("staging", "demands_uploaded", DEMANDS_UPLOADED)
CURATED_ARCHIVED = TableSpec(
    "curated", "demands_archived", DEMANDS_ARCHIVED, key=("precedentDocumentId", "demandArchivedDate")
)
CURATED_VERIFICATIONS = TableSpec("curated", "verifications", VERIFICATIONS, key=("requestId",))
ANALYTICS_SUMMARY = TableSpec("analytics", "demands_summary", DEMANDS_SUMMARY, key=("month", "sendingFirm"))
RAW_REJECTED_ITEMS = TableSpec(
    "raw",
    "rejected_items",
    T.StructType(
        [
            T.StructField("source", _S),
            T.StructField("documentId", _S),
            T.StructField("reason", _S),
            T.StructField("firstLandedAt", T.TimestampType()),
            T.StructField("item", _S),
        ]
    ),
    required=("source", "reason", "item"),
    may_be_empty=True,
)
RAW_LOAD_COUNTS = TableSpec(
    "raw",
    "load_counts",
    T.StructType(
        [
            T.StructField("tableName", _S),
            T.StructField("itemsRead", T.LongType()),
            T.StructField("rowsLoaded", T.LongType()),
            T.StructField("rowsRejected", T.LongType()),
        ]
    ),
    key=("tableName",),
)
RAW_LOAD_METRICS = TableSpec(
    "raw",
    "load_metrics",
    T.StructType([T.StructField("metricName", _S), T.StructField("value", T.LongType())]),
    key=("metricName",),
)


def _staged(name: str, rows: T.StructType, *more: T.StructField) -> TableSpec:
    """Classified items of one source: those with a reason were rejected, and only they keep their text."""
    own = [T.StructField("digest", _S), T.StructField("reason", _S), T.StructField("firstLandedAt", T.TimestampType()), T.StructField("item", _S)]
    return TableSpec("staging", name, T.StructType([*own, *more, *rows.fields]))


STAGED_DOCUMENTS = _staged("documents", CASES, T.StructField("rejectedId", _S))
STAGED_METADATA = _staged("metadata", METADATA, T.StructField("receipts", T.IntegerType()), T.StructField("archives", T.IntegerType()))
_DIGEST = T.StructField("digest", _S)
RAW_IMPORTED_CASES = TableSpec("raw", "imported_cases", T.StructType([_DIGEST, *CASES.fields]), key=("digest",), may_be_empty=True)
RAW_IMPORTED_METADATA = TableSpec("raw", "imported_metadata", T.StructType([_DIGEST, *METADATA.fields]), key=("digest",), may_be_empty=True)
RAW_IMPORT_REJECTS = TableSpec("raw", "import_rejects", RAW_REJECTED_ITEMS.schema, may_be_empty=True)
ANALYTICS_IMPORT_CHANGES = TableSpec(
    "analytics",
    "import_changes",
    T.StructType(
        [
            T.StructField("month", _S),
            T.StructField("sendingFirm", _S),
            *[T.StructField(c, T.LongType()) for c in ("uploadedBefore", "uploadedAfter", "archivedBefore", "archivedAfter")],
        ]
    ),
    key=("month", "sendingFirm"),
    may_be_empty=True,
)
ANALYTICS_ADJUSTMENTS = TableSpec(
    "analytics",
    "invoice_adjustments",
    T.StructType(
        [
            T.StructField("month", _S),
            T.StructField("sendingFirm", _S),
            *[T.StructField(c, T.LongType()) for c in ("uploadedInvoiced", "archivedInvoiced", "uploadedChange", "archivedChange")],
        ]
    ),
    key=("month", "sendingFirm"),
)
ANALYTICS_DEIDENTIFIED = TableSpec(
    "analytics",
    "deidentified_demands",
    T.StructType(
        [
            *[T.StructField(c, _S) for c in ("documentToken", "clientToken", "sendingFirm", "recipientCarrier", "claimCoverage", "lossState")],
            T.StructField("uploadedYear", T.IntegerType()),
            T.StructField("archivedYear", T.IntegerType()),
            T.StructField("daysToArchive", T.LongType()),
        ]
    ),
)
RAW_CASE_VERSIONS = TableSpec("raw", "case_versions", CASES, key=("documentId", "version"))
RAW_METADATA_CURRENT = TableSpec("raw", "metadata_current", METADATA, key=("documentId",))
RAW_SENDER_VERSIONS = TableSpec(
    "raw",
    "sender_versions",
    T.StructType([CASES[c] for c in ("documentId", "version", "sendingFirm", "matterName", "customerId")]),
    key=("documentId", "version"),
)
CURATED_FIRM_HISTORY = TableSpec(
    "curated",
    "cases_firm_history",
    T.StructType(
        [
            T.StructField("documentId", _S),
            T.StructField("sendingFirm", _S),
            T.StructField("fromVersion", T.IntegerType()),
            T.StructField("toVersion", T.IntegerType()),
            T.StructField("isCurrent", T.BooleanType()),
        ]
    ),
    key=("documentId", "fromVersion"),
)
