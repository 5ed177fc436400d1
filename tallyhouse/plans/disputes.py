"""Findings behind billing disputes: demands reopened after archiving, and claims uploaded by several firms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import numbers as N
from tallyhouse.functions import text as X
from tallyhouse.functions import times as TM
from tallyhouse.functions import variant as V
from tallyhouse.functions.unicode import canonical_name
from tallyhouse.plans.metadata import accepted_histories
from tallyhouse.session import checkpoint_dir

UNARCHIVED_ACTION = "DemandUnarchived"
REOPENED_STATUS = "DocumentReopened"


def _instant(v: Column) -> Column:
    return TM.epoch_to_timestamp(N.truncate(N.to_double(v)))


def reopening_times(audit_items: DataFrame, metadata_items: DataFrame) -> DataFrame:
    """Per document, the latest time at which the audit log or the status history has it reopened."""
    v, entry = F.col("_v"), F.col("_e")
    events = audit_items.where(F.col("item").contains(UNARCHIVED_ACTION)).select(V.parse(F.col("item")).alias("_v"))
    events = events.where(V.string_or_null(V.at(v, "$.actionType")) == UNARCHIVED_ACTION)
    events = events.select(V.text(V.at(v, "$.documentId")).alias("documentId"), _instant(V.at(v, "$.createdTs")).alias("reopenedDate"))
    entries = accepted_histories(metadata_items).select("documentId", F.explode("_history").alias("_e"))
    entries = entries.where(V.string_or_null(V.at(entry, "$.documentStatus")) == REOPENED_STATUS)
    entries = entries.select("documentId", _instant(V.at(entry, "$.timestamp")).alias("reopenedDate"))
    return events.unionByName(entries).groupBy("documentId").agg(F.max("reopenedDate").alias("reopenedDate"))


def reopened_archived_demands(archived: DataFrame, raw_audit: DataFrame, reopenings: DataFrame) -> DataFrame:
    """Archived demands whose latest reopening is later than every time they were archived."""
    demands = archived.select("precedentDocumentId", "sendingFirm", "demandArchivedDate").dropDuplicates(["precedentDocumentId"])
    last = raw_audit.groupBy("documentId").agg(TM.epoch_to_timestamp(F.max("createdTs")).alias("_lastArchived"))
    joined = demands.join(reopenings.withColumnRenamed("documentId", "precedentDocumentId"), "precedentDocumentId")
    joined = joined.join(last.withColumnRenamed("documentId", "precedentDocumentId"), "precedentDocumentId", "left")
    later = F.col("reopenedDate") > F.greatest("demandArchivedDate", "_lastArchived")
    return joined.where(later).select(*demands.columns, "reopenedDate")


def duplicate_uploads_across_firms(uploaded: DataFrame) -> DataFrame:
    """Uploads whose claim two or more different firms uploaded in the same month.

    Firms are compared by canonical name. Groups are counted and joined back, so
    a claim number that very many uploads share is never brought into one task.
    """
    checkpoint_dir(uploaded.sparkSession)
    claims = uploaded.select(
        TM.month_label(F.col("demandUploadedDate")).alias("month"),
        X.claim_key(F.col("claimNumber")).alias("claimKey"),
        "precedentDocumentId",
        "sendingFirm",
        "recipientCarrier",
    )
    claims = claims.where(F.col("claimKey").isNotNull() & (X.strip(F.col("sendingFirm")) != "")).checkpoint()
    firms = claims.select("sendingFirm").distinct().withColumn("_firm", canonical_name(F.col("sendingFirm")))
    counts = claims.join(firms, "sendingFirm").groupBy("month", "claimKey", "_firm").agg(F.count(F.lit(1)).alias("_uploads"))
    groups = counts.groupBy("month", "claimKey").agg(F.count(F.lit(1)).alias("firms"), F.sum("_uploads").alias("documents"))
    return claims.join(groups.where(F.col("firms") > 1), ["month", "claimKey"])
