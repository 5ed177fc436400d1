"""The raw audit table of archive events, and each document's latest archive events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_text as J
from tallyhouse.functions import numbers as N
from tallyhouse.functions import per_context
from tallyhouse.functions import variant as V
from tallyhouse.operators.latest import latest_with_ties
from tallyhouse.schemas import AUDIT
from tallyhouse.sources.landed import item_digest

ARCHIVE_ACTION = "DemandArchived"


def _payload_value(v: Column, name: str) -> Column:
    """A payload field: {"S": x} gives x, another object or list its JSON text, text as is, null NULL."""
    value = V.at(V.at(v, "$.payload"), V.key(name))
    wrapped = V.at(value, "$.S")
    source_text = J.value_text(F.col("item"), f"$.payload.{name}")
    return (
        F.when(V.is_object(value) & wrapped.isNotNull(), V.text(wrapped))
        .when(V.is_object(value) | V.is_array(value), J.spaced(source_text))
        .otherwise(V.text(value))
    )


def payload_usable(v: Column) -> Column:
    return V.is_object(V.at(v, "$.payload"))


def archive_events(audit: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Archive-action items with their digest, parsed variant and the columns named in ``keep``.

    A text test on the raw item skips parsing every row that cannot be an
    archive action; the exact test on the parsed action type follows.
    """
    candidates = audit.where(F.col("item").contains(ARCHIVE_ACTION))
    parsed = candidates.select("item", *(keep or []), item_digest(F.col("item")).alias("_digest"), V.parse(F.col("item")).alias("_v"))
    return parsed.where(V.string_or_null(V.at(F.col("_v"), "$.actionType")) == ARCHIVE_ACTION)


def audit_columns(v: Column) -> dict[str, Column]:
    usable = payload_usable(v)
    return {
        "auditRecordId": V.text(V.at(v, "$.auditRecordId")),
        "documentId": V.text(V.at(v, "$.documentId")),
        "createdTs": N.round_half_away(N.to_double(V.at(v, "$.createdTs"))),
        "actionType": V.text(V.at(v, "$.actionType")),
        "lastArchiveReason": F.when(usable, _payload_value(v, "archiveReason")),
        "lastArchiveComment": F.when(usable, _payload_value(v, "archiveComments")),
    }


@per_context
def _audit_select() -> list[Column]:
    cols = audit_columns(F.col("_v"))
    return [payload_usable(F.col("_v")).alias("_payload"), *[cols[f.name].cast(f.dataType).alias(f.name) for f in AUDIT.fields]]


def classify_events(audit: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every archive item's digest, payload flag and audit columns; not de-duplicated."""
    return archive_events(audit, keep).select("_digest", *(keep or []), *_audit_select())


def classify_audit(audit: DataFrame) -> DataFrame:
    """One row per distinct archive item: digest, payload flag and the audit columns."""
    return classify_events(audit).dropDuplicates(["_digest"])


def build_audit(audit: DataFrame) -> DataFrame:
    """The raw audit table: one row per distinct archive-action item."""
    return classify_audit(audit).select(*AUDIT.fieldNames())


def latest_archive_event(raw_audit: DataFrame) -> DataFrame:
    """Per document, every archive row at its greatest createdTs; NULL times and ids never qualify."""
    return latest_with_ties(raw_audit, "documentId", "createdTs").select(
        "documentId", "auditRecordId", "createdTs", "lastArchiveReason", "lastArchiveComment"
    )
