"""The raw metadata table, built from landed metadata items.

Upload time is the item's ``createdTs``; receipt and archive times come from
the status history, taking the last entry in list order.  An item whose
history holds a non-object entry or an unreadable receipt or archive time is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import numbers as N
from tallyhouse.functions import per_context
from tallyhouse.functions import times as TM
from tallyhouse.functions import variant as V
from tallyhouse.schemas import METADATA
from tallyhouse.sources.landed import item_digest

RECEIVED = "DocumentReceived"
ARCHIVED = "DocumentArchived"


def _status(e: Column) -> Column:
    return V.text(V.at(e, "$.documentStatus"))


def _time_set(e: Column) -> Column:
    t = V.at(e, "$.timestamp")
    return t.isNotNull() & ~V.is_null(t)


def history(v: Column) -> Column:
    """The status history as a list, NULL when it is not a list."""
    return V.as_array(V.at(v, "$.documentStatusHistory"))


def reject_reason(v: Column) -> Column:
    """'bad_entry' or 'bad_time' for the first offending history entry, NULL when the item is accepted."""

    def problem(e: Column) -> Column:
        return F.when(~V.is_object(e), F.lit("bad_entry")).when(
            _status(e).isin(RECEIVED, ARCHIVED) & _time_set(e) & ~N.is_numeric(V.at(e, "$.timestamp")),
            F.lit("bad_time"),
        )

    problems = F.filter(F.transform(history(v), problem), lambda p: p.isNotNull())
    return F.try_element_at(problems, F.lit(1))


def document_id(v: Column) -> Column:
    """The item's documentId; 'unknown' when the key is missing (a JSON null stays NULL)."""
    raw = V.at(v, "$.documentId")
    return F.when(raw.isNull(), F.lit("unknown")).otherwise(V.text(raw))


def metadata_columns(v: Column) -> dict[str, Column]:
    h = history(v)
    return {
        "documentType": V.text(V.at(v, "$.documentType")),
        "documentId": document_id(v),
        "receiptAckTimeStamp": TM.last_status_time(h, RECEIVED),
        "demandIsDeliverable": F.try_variant_get(v, "$.demandIsDeliverable", "boolean"),
        "demandTemplateId": V.text(V.at(v, "$.demandTemplateId")),
        "demandTemplatePinnedVersion": F.lit(None).cast("string"),
        "demandUploadedTimeStamp": N.round_half_away(N.to_double(V.at(v, "$.createdTs"))),
        "demandArchivedTimeStamp": TM.last_status_time(h, ARCHIVED),
    }


@per_context
def _classified_columns() -> list[Column]:
    v = F.col("_v")
    cols = metadata_columns(v)
    return [
        status_entries(v, RECEIVED).alias("_receipts"),
        status_entries(v, ARCHIVED).alias("_archives"),
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in METADATA.fields],
    ]


@per_context
def _reason_column() -> Column:
    return reject_reason(F.col("_v")).alias("reason")


def parsed_metadata(metadata: DataFrame, keep_item: bool = False) -> DataFrame:
    """Distinct metadata items parsed: digest, variant, reject reason (and the text when asked)."""
    extra = [F.col("item")] if keep_item else []
    return metadata.select(
        item_digest(F.col("item")).alias("_digest"), *extra, V.parse(F.col("item")).alias("_v")
    ).select("_digest", *(["item"] if keep_item else []), "_v", _reason_column())


def status_entries(v: Column, status: str) -> Column:
    """Number of history entries with this status and a non-null timestamp."""
    h = F.coalesce(history(v), F.array().cast("array<variant>"))
    return F.size(F.filter(h, lambda e: (_status(e) == status) & _time_set(e)))


def classify_items(metadata: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every item's digest, reject reason, status-entry counts and metadata columns; not de-duplicated.

    Columns named in ``keep`` are carried along.
    """
    keep = keep or []
    parsed = metadata.select(item_digest(F.col("item")).alias("_digest"), *keep, V.parse(F.col("item")).alias("_v"))
    return parsed.select("_digest", *keep, _reason_column(), *_classified_columns())


def classify_metadata(metadata: DataFrame) -> DataFrame:
    """One row per distinct item text: digest, reject reason, status-entry counts and the metadata columns."""
    return classify_items(metadata).dropDuplicates(["_digest"])


def build_metadata(metadata: DataFrame) -> DataFrame:
    """The raw metadata table: one row per distinct accepted metadata item."""
    return classify_metadata(metadata).where(F.col("reason").isNull()).select(*METADATA.fieldNames())


def rejected_metadata(metadata: DataFrame) -> DataFrame:
    """Rejected metadata items, one per distinct text, with their documentId and reason."""
    return classify_metadata(metadata).where(F.col("reason").isNotNull()).select("documentId", "reason")


def accepted_histories(metadata: DataFrame) -> DataFrame:
    """Accepted distinct items whose history is a list: digest, documentId, history entries."""
    parsed = parsed_metadata(metadata)
    return (
        parsed.where(F.col("reason").isNull() & history(F.col("_v")).isNotNull())
        .select("_digest", document_id(F.col("_v")).alias("documentId"), history(F.col("_v")).alias("_history"))
        .dropDuplicates(["_digest"])
    )


def document_status_times(metadata: DataFrame) -> DataFrame:
    """Per accepted item and distinct status: the last recorded time of that status and its entry count."""
    items = accepted_histories(metadata)
    entries = items.select("_digest", "documentId", F.posexplode("_history").alias("_pos", "_e"))
    entries = entries.select(
        "_digest",
        "documentId",
        "_pos",
        _status(F.col("_e")).alias("documentStatus"),
        F.when(_time_set(F.col("_e")), V.at(F.col("_e"), "$.timestamp")).alias("_t"),
    ).where(F.col("documentStatus").isNotNull())
    grouped = entries.groupBy("_digest", "documentId", "documentStatus").agg(
        F.max(F.when(F.col("_t").isNotNull(), F.struct(F.col("_pos"), N.to_double(F.col("_t")).alias("t")))).alias("_last"),
        F.count(F.lit(1)).alias("entries"),
    )
    return grouped.select(
        "documentId", "documentStatus", N.truncate(F.col("_last.t")).alias("statusTime"), "entries"
    )


def archive_time_order_anomalies(metadata: DataFrame) -> DataFrame:
    """Accepted items whose archive time by list order differs from their latest archive entry by time."""
    items = accepted_histories(metadata)

    def archived_entry(e: Column) -> Column:
        return (_status(e) == ARCHIVED) & _time_set(e) & N.is_numeric(V.at(e, "$.timestamp"))

    times = F.transform(F.filter(F.col("_history"), archived_entry), lambda e: N.truncate(N.to_double(V.at(e, "$.timestamp"))))
    out = items.select(
        "documentId",
        F.size(times).cast("bigint").alias("archiveEntries"),
        TM.last_status_time(F.col("_history"), ARCHIVED).alias("lastTime"),
        F.array_max(times).alias("maxTime"),
    )
    return out.where(~F.col("lastTime").eqNullSafe(F.col("maxTime")))
