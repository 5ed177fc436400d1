"""Operational and invoicing reports over the raw tables and the datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tallyhouse.functions import numbers as N
from tallyhouse.functions import text as X
from tallyhouse.functions import times as TM
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.latest import latest_by
from tallyhouse.operators.stats import grouped_distribution
from tallyhouse.plans.datasets import latest_case_version
from tallyhouse.plans.templates import latest_template_version

SECONDS_PER_DAY = 86_400
LATE_AFTER_SECONDS = 30 * SECONDS_PER_DAY
# End of the reported span, the as-of instant of the backlog ageing.
DATA_SPAN_END = "2025-11-01 00:00:00"
# Relative accuracy parameter of the approximate percentiles (rank error about n / accuracy).
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def _not_true(c: Column) -> Column:
    return ~F.coalesce(c, F.lit(False))


def _document_firms(raw_cases: DataFrame, column: str) -> DataFrame:
    return latest_case_version(raw_cases).where(F.col("documentId").isNotNull()).select("documentId", column)


def firm_monthly_funnel(raw_cases: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Per firm and month: documents uploaded, acknowledged and archived, without template filtering."""
    meta = raw_metadata.distinct().join(_document_firms(raw_cases, "sendingFirm"), "documentId")
    events = meta.select(
        "sendingFirm",
        F.explode(
            F.array(
                F.struct(F.lit("uploaded").alias("kind"), F.col("demandUploadedTimeStamp").alias("t")),
                F.struct(F.lit("received").alias("kind"), F.col("receiptAckTimeStamp").alias("t")),
                F.struct(F.lit("archived").alias("kind"), F.col("demandArchivedTimeStamp").alias("t")),
            )
        ).alias("e"),
    ).where(F.col("e.t").isNotNull())
    month = TM.month_label(TM.epoch_to_timestamp(F.col("e.t"))).alias("month")
    return events.groupBy(month, "sendingFirm").agg(
        *[F.count_if(F.col("e.kind") == k).cast("bigint").alias(k) for k in ["uploaded", "received", "archived"]]
    )


def archive_days(uploaded: DataFrame, archived: DataFrame) -> DataFrame:
    """Days from upload to archive per archived row paired with its uploaded row."""
    up = uploaded.select("precedentDocumentId", "demandUploadedDate")
    pairs = archived.select("precedentDocumentId", "sendingFirm", "demandArchivedDate").join(up, "precedentDocumentId")
    secs = F.unix_micros(F.col("demandArchivedDate")) - F.unix_micros(F.col("demandUploadedDate"))
    return pairs.select("sendingFirm", (secs / 1e6 / SECONDS_PER_DAY).alias("days"))


def time_to_archive_by_firm(uploaded: DataFrame, archived: DataFrame) -> DataFrame:
    """Per firm: archived demands, mean, exact median and maximum days from upload to archive."""
    dist = grouped_distribution(archive_days(uploaded, archived), ["sendingFirm"], "days")
    return dist.select(
        "sendingFirm",
        F.col("n").cast("bigint").alias("archivedDemands"),
        F.col("mean").alias("meanDays"),
        F.col("median").alias("medianDays"),
        F.col("max").alias("maxDays"),
    )


def approx_archive_delay_quantiles(uploaded: DataFrame, archived: DataFrame) -> DataFrame:
    """Per firm: exact count and approximate median and 90th percentile of days to archive."""
    days = archive_days(uploaded, archived)
    q = F.percentile_approx("days", [0.5, 0.9], PERCENTILE_ACCURACY)
    return days.groupBy("sendingFirm").agg(F.count(F.lit(1)).cast("bigint").alias("archivedDemands"), q.alias("_q")).select(
        "sendingFirm", "archivedDemands", F.col("_q")[0].alias("p50Days"), F.col("_q")[1].alias("p90Days")
    )


def carrier_monthly_volume(uploaded: DataFrame) -> DataFrame:
    """Per month and carrier: demands, distinct firms and distinct claims."""
    claim = F.upper(X.strip(F.col("claimNumber")))
    return uploaded.groupBy(TM.month_label(F.col("demandUploadedDate")).alias("month"), "recipientCarrier").agg(
        F.count(F.lit(1)).cast("bigint").alias("demands"),
        F.countDistinct("sendingFirm").cast("bigint").alias("firms"),
        F.countDistinct(claim).cast("bigint").alias("claims"),
    )


def archive_reason_breakdown(archived: DataFrame) -> DataFrame:
    """Archived demands per month and (trimmed) archive reason, and how many carry a comment."""
    return archived.groupBy(
        TM.month_label(F.col("demandArchivedDate")).alias("month"), X.strip(F.col("lastArchiveReason")).alias("reason")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("archived"),
        F.count_if(F.col("lastArchiveComment") != "").cast("bigint").alias("withComment"),
    )


def template_usage(raw_metadata: DataFrame, raw_templates: DataFrame) -> DataFrame:
    """Uploaded documents per demand template, with the template's current name and client-level flag."""
    used = raw_metadata.where(
        F.col("demandUploadedTimeStamp").isNotNull() & F.col("demandTemplateId").isNotNull() & (F.col("demandTemplateId") != "")
    )
    counts = used.groupBy("demandTemplateId").agg(F.countDistinct("documentId").cast("bigint").alias("documents"))
    current = latest_template_version(raw_templates).select(
        F.col("templateId").alias("demandTemplateId"), "templateName", "clientLevel"
    )
    return counts.join(current, "demandTemplateId", "left").select("demandTemplateId", "templateName", "clientLevel", "documents")


def reportable(verifications: DataFrame) -> DataFrame:
    """Requests that are neither excluded from reporting nor flagged duplicate."""
    return verifications.where(_not_true(F.col("excludeFromReporting")) & _not_true(F.col("duplicateRequest")))


def verification_turnaround(verifications: DataFrame) -> DataFrame:
    """Per month and firm: reportable requests, closed ones, and their mean and maximum hours open."""
    rows = reportable(verifications).where(F.col("requestCreatedDatetime").isNotNull())
    return rows.groupBy(
        F.date_format(F.col("requestCreatedDatetime"), "yyyy-MM").alias("month"), X.rstrip(F.col("firmName")).alias("firmName")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count(F.col("verifyCloseDatetime")).cast("bigint").alias("closed"),
        F.avg("verifyTimeOpen").alias("avgHoursOpen"),
        F.max("verifyTimeOpen").alias("maxHoursOpen"),
    )


def firm_monthly_billing(summary: DataFrame, turnaround: DataFrame) -> DataFrame:
    """Invoice basis per month and firm: uploaded and archived demands and reportable verification requests."""
    demands = (
        summary.where(F.col("sendingFirm").isNotNull())
        .groupBy("month", X.rstrip(F.col("sendingFirm")).alias("firm"))
        .agg(F.sum("uploaded").alias("uploaded"), F.sum("archived").alias("archived"))
    )
    requests = (
        turnaround.where(F.col("firmName").isNotNull())
        .groupBy("month", X.rstrip(F.col("firmName")).alias("firm"))
        .agg(F.sum("requests").alias("verifications"))
    )
    joined = demands.join(requests, ["month", "firm"], "full")
    return joined.select(
        "month", "firm", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["uploaded", "archived", "verifications"]]
    )


def claim_cross_reference(uploaded: DataFrame, verifications: DataFrame) -> DataFrame:
    """Uploaded demands and verification requests for the same normalised claim number, each pair once."""
    demands = uploaded.select("precedentDocumentId", "recipientCarrier", X.claim_key(F.col("claimNumber")).alias("claimKey")).where(
        F.col("claimKey").isNotNull()
    )
    requests = verifications.select("requestId", "reportingCarrier", X.claim_key(F.col("reportingClaimNumber")).alias("claimKey")).where(
        F.col("claimKey").isNotNull()
    )
    pairs = demands.join(requests, "claimKey")
    same = F.coalesce(F.col("recipientCarrier") == F.col("reportingCarrier"), F.lit(False))
    return pairs.select("precedentDocumentId", "requestId", "claimKey", same.alias("sameCarrier")).distinct()


def duplicate_demand_groups(raw_cases: DataFrame) -> DataFrame:
    """Documents linked through a shared claim number or matter id, as connected groups of two or more."""
    docs = raw_cases.where(F.col("documentId").isNotNull())
    claim = X.claim_key(F.col("claimNumber"))
    matter = F.when((F.col("matterTechId").isNotNull()) & (F.col("matterTechId") != ""), F.col("matterTechId"))
    edges = docs.select(
        F.col("documentId").alias("node"),
        F.explode(F.array_compact(F.array(F.concat(F.lit("claim:"), claim), F.concat(F.lit("matter:"), matter)))).alias("link"),
    )
    groups = connected_components(edges, "node", "link")
    sized = groups.withColumn("groupSize", F.count(F.lit(1)).over(Window.partitionBy("component")).cast("bigint"))
    return sized.where(F.col("groupSize") >= 2).select(
        F.col("node").alias("documentId"), F.col("component").alias("groupId"), "groupSize"
    )


def firm_spelling_variants(raw_cases: DataFrame, verifications: DataFrame) -> DataFrame:
    """Firm names stored in several spellings that differ only in case, whitespace or Unicode form."""
    from tallyhouse.functions.unicode import canonical_name

    names = raw_cases.select(F.col("sendingFirm").alias("spelling")).unionByName(
        verifications.select(F.col("firmName").alias("spelling"))
    ).where(F.col("spelling").isNotNull())
    spellings = names.groupBy("spelling").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    keyed = spellings.withColumn("canonical", canonical_name(F.col("spelling")))
    variants = keyed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("canonical")))
    return variants.where(F.col("_n") >= 2).select("canonical", "spelling", "rows")


def approx_distinct_claims_by_carrier(raw_cases: DataFrame) -> DataFrame:
    """Approximate distinct claim numbers per carrier over all case versions."""
    keyed = raw_cases.select("recipientCarrier", X.claim_key(F.col("claimNumber")).alias("k")).where(F.col("k").isNotNull())
    return keyed.groupBy("recipientCarrier").agg(F.approx_count_distinct("k", DISTINCT_RSD).cast("double").alias("approxClaims"))


def approx_verify_time_percentiles(verifications: DataFrame) -> DataFrame:
    """Per reporting carrier: requests, approximate median and 95th percentile of hours open."""
    rows = verifications.where(F.col("verifyTimeOpen").isNotNull() & _not_true(F.col("excludeFromReporting")))
    q = F.percentile_approx("verifyTimeOpen", [0.5, 0.95], PERCENTILE_ACCURACY)
    return rows.groupBy("reportingCarrier").agg(F.count(F.lit(1)).cast("bigint").alias("requests"), q.alias("_q")).select(
        "reportingCarrier", "requests", F.col("_q")[0].alias("p50Hours"), F.col("_q")[1].alias("p95Hours")
    )


def top_firms_by_month(uploaded: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` firms with the most uploaded demands in each month (ties by name)."""
    counts = (
        uploaded.where(F.col("sendingFirm").isNotNull())
        .groupBy(TM.month_label(F.col("demandUploadedDate")).alias("month"), "sendingFirm")
        .agg(F.count(F.lit(1)).cast("bigint").alias("uploaded"))
    )
    w = Window.partitionBy("month").orderBy(F.col("uploaded").desc(), F.col("sendingFirm").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "sendingFirm", "uploaded")


def unmatched_documents(raw_cases: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Document ids found only in the case table or only in the metadata table."""
    cases = raw_cases.select("documentId").where(F.col("documentId").isNotNull()).distinct().withColumn("_c", F.lit(True))
    meta = (
        raw_metadata.select("documentId")
        .where(F.col("documentId").isNotNull() & (F.col("documentId") != "unknown"))
        .distinct()
        .withColumn("_m", F.lit(True))
    )
    joined = cases.join(meta, "documentId", "full")
    side = F.when(F.col("_m").isNull(), F.lit("no_metadata")).when(F.col("_c").isNull(), F.lit("no_case"))
    return joined.select("documentId", side.alias("side")).where(F.col("side").isNotNull())


def event_seconds(item: Column) -> Column:
    """An item's createdTs as epoch seconds (number or numeric text), read without a full parse."""
    raw = F.get_json_object(item, "$.createdTs")
    return F.when(N.numeric_text(raw), F.trim(raw).cast("double"))


def late_arrivals_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and landing month: rows with an event time, rows landed over 30 days late, the longest lag in days."""
    out = None
    for name, df in sources.items():
        rows = df.select(
            F.lit(name).alias("source"),
            F.col("landedAt"),
            (F.unix_micros(F.col("landedAt")) / 1e6 - event_seconds(F.col("item"))).alias("lag"),
        ).where(F.col("lag").isNotNull())
        out = rows if out is None else out.unionByName(rows)
    return out.groupBy("source", TM.month_label(F.col("landedAt")).alias("landedMonth")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rowsLanded"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).cast("bigint").alias("lateRows"),
        N.truncate(F.max("lag") / SECONDS_PER_DAY).alias("maxLagDays"),
    )


def archive_state_mismatch(raw_metadata: DataFrame, raw_audit: DataFrame) -> DataFrame:
    """Documents archived according to only one of the status history and the audit log."""
    meta = (
        raw_metadata.where(F.col("documentId").isNotNull() & (F.col("documentId") != "unknown"))
        .groupBy("documentId")
        .agg(F.count(F.col("demandArchivedTimeStamp")).alias("_archived"), F.max("demandArchivedTimeStamp").alias("metadataTime"))
    )
    audit = raw_audit.where(F.col("documentId").isNotNull()).groupBy("documentId").agg(F.max("createdTs").alias("auditTime"), F.lit(True).alias("inAudit"))
    joined = meta.join(audit, "documentId", "full").select(
        "documentId",
        F.coalesce(F.col("_archived") > 0, F.lit(False)).alias("inMetadata"),
        F.coalesce(F.col("inAudit"), F.lit(False)).alias("inAudit"),
        "metadataTime",
        "auditTime",
    )
    return joined.where(F.col("inMetadata") != F.col("inAudit"))


def firm_case_managers(raw_cases: DataFrame) -> DataFrame:
    """Per firm, each case manager named on its current demands and on how many documents."""
    current = latest_case_version(raw_cases)
    names = current.select("sendingFirm", "documentId", F.explode(F.array_distinct("assignedCaseCollaborator")).alias("manager"))
    return (
        names.where(F.col("manager") != "")
        .groupBy("sendingFirm", "manager")
        .agg(F.countDistinct("documentId").cast("bigint").alias("documents"))
    )


def open_demand_aging(uploaded: DataFrame, as_of: str = DATA_SPAN_END) -> DataFrame:
    """Uploaded, unarchived demands per firm, bucketed by whole days open at ``as_of``."""
    open_rows = uploaded.where(F.col("demandArchivedDate").isNull())
    secs = F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros(F.col("demandUploadedDate"))
    age = N.truncate(secs / 1e6 / SECONDS_PER_DAY)
    bucket = F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 180, "91-180").otherwise("181+")
    return open_rows.groupBy("sendingFirm", bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("bigint").alias("openDemands"))


def carrier_receipt_lag(raw_cases: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Per carrier: acknowledged demands, exact median and maximum hours from upload to receipt."""
    meta = raw_metadata.distinct().where(F.col("demandUploadedTimeStamp").isNotNull() & F.col("receiptAckTimeStamp").isNotNull())
    rows = meta.join(_document_firms(raw_cases, "recipientCarrier"), "documentId").select(
        "recipientCarrier", ((F.col("receiptAckTimeStamp") - F.col("demandUploadedTimeStamp")) / 3600.0).alias("hours")
    )
    dist = grouped_distribution(rows, ["recipientCarrier"], "hours")
    return dist.select(
        "recipientCarrier", F.col("n").cast("bigint").alias("acknowledged"), F.col("median").alias("medianHours"), F.col("max").alias("maxHours")
    )


def verification_status_summary(verifications: DataFrame) -> DataFrame:
    """Monthly requests by request status and coverage status, with excluded and duplicate counts."""
    return verifications.groupBy(
        F.date_format(F.col("requestCreatedDatetime"), "yyyy-MM").alias("month"), "requestStatus", "coverageStatus"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("excludeFromReporting")).cast("bigint").alias("excluded"),
        F.count_if(F.col("duplicateRequest")).cast("bigint").alias("duplicates"),
    )
