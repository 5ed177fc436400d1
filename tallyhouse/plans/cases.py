"""The raw cases table, built from landed document version items.

An item is kept only when the fields the case builder reads are all usable;
otherwise it is quarantined with the first rule it breaks.  Identical item
texts count once: rows are flattened first and de-duplicated on the item's
digest, so the shuffle carries the narrow case row, not the item text.

The flattening runs as staged projections: each container is extracted once
into its own column and later stages refer to it, which keeps the expression
trees small for the optimizer and for code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import names as P
from tallyhouse.functions import per_context
from tallyhouse.functions import numbers as N
from tallyhouse.functions import text as X
from tallyhouse.functions import variant as V
from tallyhouse.schemas import CASES
from tallyhouse.sources.landed import item_digest

# Reject reasons, in the order the rules are checked.
REJECT_REASONS = [
    "due_date",
    "created_ts",
    "version",
    "attachments",
    "firm_name",
    "document_id",
    "customer_id",
    "claim_coverage",
    "claim_number",
    "carrier_name",
]

_METADATA_FIELDS = ["relatedInsuranceId", "clientId", "matterId", "matterTechId", "matterName"]
_CLAIM_FIELDS = ["lossState", "claimNumber", "claimCoverage"]
_PEOPLE = {"clientName": "claimant", "assignedCaseManager": "primaryContact", "assignedAttorney": "attorney"}
_CONTAINERS = ["_matter", "_claim", "_firm"]


def _c(name: str) -> Column:
    return F.col(name)


def _containers(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Stage 1: the top-level values the builder reads, one column each."""
    v = _c("_v")
    return parsed.select(
        "_digest",
        *keep,
        V.at(v, "$.demandDetails").alias("_details"),
        V.at(v, "$.createdTs").alias("_created"),
        V.at(v, "$.version").alias("_version"),
        V.at(v, "$.attachments").alias("_attachments"),
        V.at(v, "$.sendingFirm").alias("_firm"),
        V.at(v, "$.claimInfo").alias("_claim"),
        V.at(v, "$.recipientCarrier").alias("_carrier"),
        V.at(v, "$.documentId").alias("_documentId"),
        V.at(v, "$.customerId").alias("_customerId"),
        V.parse_if_text(V.at(v, "$.caseManagementMetadata")).alias("_matter"),
    )


def _shapes(df: DataFrame) -> DataFrame:
    """Stage 2: object tests of the containers and the values nested one level down."""
    return df.select(*[F.col(c) for c in df.columns], *_shape_columns())


@per_context
def _shape_columns() -> list[Column]:
    out = []
    for c in ["_details", "_firm", "_claim", "_carrier", "_matter"]:
        out.append(V.is_object(_c(c)).alias(c + "_obj"))
    out.append(V.at(_c("_details"), "$.demandResponseRelativeDueDate").alias("_due"))
    out.append(V.at(_c("_firm"), "$.firmName").alias("_firmName"))
    for c in _CONTAINERS:
        for role in _PEOPLE.values():
            out.append(V.at(_c(c), V.key(role)).alias(f"{c}_{role}"))
    return out


@per_context
def _reason() -> Column:
    """The first broken rule, or NULL when the item is kept (stage 3)."""

    def attachment_ok(a: Column) -> Column:
        return V.is_object(a) & V.has_key(a, "sourceFileSize") & N.is_numeric(V.at(a, "$.createdTs"))

    due = _c("_due")
    checks = [
        _c("_details_obj") & due.isNotNull() & (N.falsy(due) | N.is_numeric(due)),
        N.is_numeric(_c("_created")),
        N.is_numeric(_c("_version")),
        F.coalesce(F.forall(V.as_array(_c("_attachments")), attachment_ok), F.lit(False)),
        _c("_firm_obj") & V.has_key(_c("_firm"), "firmName"),
        _c("_documentId").isNotNull(),
        _c("_customerId").isNotNull(),
        _c("_claim_obj") & V.has_key(_c("_claim"), "claimCoverage"),
        _c("_claim_obj") & V.has_key(_c("_claim"), "claimNumber"),
        _c("_carrier_obj") & V.has_key(_c("_carrier"), "carrierCommonName"),
    ]
    reason = F.lit(None).cast("string")
    for ok, name in zip(reversed(checks), reversed(REJECT_REASONS)):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return reason


def _nested(container: str, name: str) -> Column:
    return F.when(_c(container + "_obj"), V.unwrap_s(V.at(_c(container), V.key(name))))


def _person(role: str) -> Column:
    """Name of ``role`` from the last container holding a non-empty object there."""
    found = []
    for c in reversed(_CONTAINERS):
        p = _c(f"{c}_{role}")
        found.append(F.when(_c(c + "_obj") & P.non_empty_object(p), P.person_name(p)))
    return F.coalesce(*found)


@per_context
def _case_columns() -> dict[str, Column]:
    """The 17 raw case columns, from the stage-2 columns (stage 3)."""
    firm_name = _c("_firmName")
    out = {
        "documentId": V.text(_c("_documentId")),
        "customerId": V.text(_c("_customerId")),
        "version": N.round_half_away(N.to_double(_c("_version")), "int"),
        "sendingFirm": F.when(V.is_string(firm_name), X.rstrip(V.text(firm_name))).otherwise(V.text(firm_name)),
        "recipientCarrier": V.text(V.at(_c("_carrier"), "$.carrierCommonName")),
        "assignedCaseCollaborator": F.coalesce(P.names_from_list(_c("_firm")), F.array().cast("array<string>")),
    }
    for name in _METADATA_FIELDS:
        out[name] = _nested("_matter", name)
    for name in _CLAIM_FIELDS:
        out[name] = _nested("_claim", name)
    for column, role in _PEOPLE.items():
        out[column] = _person(role)
    return out


def classify_parsed(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Case rows of parsed items (``_digest``, ``_v``): reason (NULL when kept), rejected id, case columns.

    Columns named in ``keep`` are carried along.  Not de-duplicated; callers
    drop repeated digests.
    """
    keep = keep or []
    staged = _shapes(_containers(parsed, keep))
    return staged.select("_digest", *keep, *_final_columns())


@per_context
def _final_columns() -> list[Column]:
    cols = _case_columns()
    return [
        _reason().alias("reason"),
        V.string_or_null(_c("_documentId")).alias("_rejectedId"),
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in CASES.fields],
    ]


def parse_documents(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return documents.select(item_digest(_c("item")).alias("_digest"), *(keep or []), V.parse(_c("item")).alias("_v"))


def classify_documents(documents: DataFrame) -> DataFrame:
    """One row per distinct item text: digest, reject reason (NULL when kept), and the case columns."""
    return classify_parsed(parse_documents(documents)).dropDuplicates(["_digest"])


def build_cases(documents: DataFrame) -> DataFrame:
    """The raw cases table: one row per distinct accepted document item."""
    return classify_documents(documents).where(_c("reason").isNull()).select(*CASES.fieldNames())


def reject_malformed_documents(documents: DataFrame) -> DataFrame:
    """Rejected document items, one per distinct text, with their id (when text) and first broken rule."""
    return (
        classify_documents(documents)
        .where(_c("reason").isNotNull())
        .select(_c("_rejectedId").alias("documentId"), "reason")
    )
