"""The reporting datasets: uploaded and archived demands, and their monthly summary.

Each demand dataset pairs a document's case row with its metadata and keeps
the pair with the highest case version, then the greatest upload time, then
the greatest archive time.  Because that order is lexicographic with the case
terms first, the best pair is the best case row joined to the best metadata
row; both sides are reduced to one row per document before the join, so the
join never multiplies versions by metadata rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import times as TM
from tallyhouse.operators.latest import latest_by, latest_with_ties
from tallyhouse.plans.templates import latest_template_version
from tallyhouse.schemas import CASES, DEMANDS_ARCHIVED, DEMANDS_UPLOADED


def latest_case_version(raw_cases: DataFrame) -> DataFrame:
    """The current case row of every document (NULL id its own group).

    Highest version; ties go to the greatest (sendingFirm, matterName, customerId), NULL lowest.
    """
    order = [F.col("version"), F.col("sendingFirm"), F.col("matterName"), F.col("customerId")]
    return latest_by(raw_cases, ["documentId"], order).select(*CASES.fieldNames())


def _latest_metadata(raw_metadata: DataFrame, reached: str) -> DataFrame:
    """Per document, the metadata row with the greatest upload, then archive time, among rows where ``reached`` is set."""
    rows = raw_metadata.where(F.col(reached).isNotNull() & F.col("documentId").isNotNull()).select(
        "documentId", "demandTemplateId", "demandUploadedTimeStamp", "demandArchivedTimeStamp"
    )
    return latest_by(rows, ["documentId"], [F.col("demandUploadedTimeStamp"), F.col("demandArchivedTimeStamp")])


def template_allowed(pairs: DataFrame, raw_templates: DataFrame) -> DataFrame:
    """Keep rows whose demandTemplateId is NULL or '', or names a current template that is not client-level.

    The current-template lookup has one row per template id; Spark broadcasts
    it when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    current = latest_template_version(raw_templates).select(
        F.col("templateId").alias("_templateId"), F.col("clientLevel").alias("_clientLevel")
    )
    joined = pairs.join(current, pairs["demandTemplateId"] == current["_templateId"], "left")
    tid = F.col("demandTemplateId")
    keep = tid.isNull() | (tid == "") | (F.col("_clientLevel") == "NO")
    return joined.where(keep).drop("_templateId", "_clientLevel")


def _document_pairs(raw_cases: DataFrame, raw_metadata: DataFrame, reached: str) -> DataFrame:
    cases = latest_case_version(raw_cases.where(F.col("documentId").isNotNull()))
    return cases.join(_latest_metadata(raw_metadata, reached), "documentId")


def demands_uploaded(raw_cases: DataFrame, raw_metadata: DataFrame, raw_templates: DataFrame) -> DataFrame:
    """Latest version of each uploaded demand whose template is not client-level; archived demands stay in."""
    pairs = template_allowed(_document_pairs(raw_cases, raw_metadata, "demandUploadedTimeStamp"), raw_templates)
    cols: dict[str, Column] = {
        "precedentDocumentId": F.col("documentId"),
        "matterClientId": F.col("clientId"),
        "demandUploadedDate": TM.epoch_to_timestamp(F.col("demandUploadedTimeStamp")),
        "demandArchivedDate": TM.epoch_to_timestamp(F.col("demandArchivedTimeStamp")),
    }
    return pairs.select(*[cols.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in DEMANDS_UPLOADED.fields])


def demands_archived(
    raw_cases: DataFrame, raw_metadata: DataFrame, raw_templates: DataFrame, raw_audit: DataFrame
) -> DataFrame:
    """Latest version of each archived, eligible demand with the reason and comment of its last archive event.

    Tied latest archive events all join, so a document can give several rows.
    """
    pairs = template_allowed(_document_pairs(raw_cases, raw_metadata, "demandArchivedTimeStamp"), raw_templates)
    events = latest_with_ties(raw_audit, "documentId", "createdTs").select(
        "documentId", "lastArchiveReason", "lastArchiveComment"
    )
    joined = pairs.join(events, "documentId", "left")
    cols: dict[str, Column] = {
        "precedentDocumentId": F.col("documentId"),
        "demandArchivedDate": TM.epoch_to_timestamp(F.col("demandArchivedTimeStamp")),
        "lastArchiveReason": F.coalesce(F.col("lastArchiveReason"), F.lit("")),
        "lastArchiveComment": F.coalesce(F.col("lastArchiveComment"), F.lit("")),
    }
    return joined.select(*[cols.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in DEMANDS_ARCHIVED.fields])


def monthly_counts(df: DataFrame, time: str, name: str) -> DataFrame:
    """Rows per (month of ``time``, sendingFirm), every row counted."""
    return df.groupBy(TM.month_label(F.col(time)).alias("month"), "sendingFirm").agg(F.count(F.lit(1)).alias(name))


def demands_summary(uploaded: DataFrame, archived: DataFrame) -> DataFrame:
    """Uploaded and archived counts per month and firm.

    The two counts align on equal month and firm; a NULL firm never equals
    anything, so a month can hold one NULL-firm row with uploads and another
    with archives.
    """
    up = monthly_counts(uploaded, "demandUploadedDate", "uploaded")
    ar = monthly_counts(archived, "demandArchivedDate", "archived")
    joined = up.join(ar, ["month", "sendingFirm"], "full")
    return joined.select(
        "month",
        "sendingFirm",
        F.coalesce("uploaded", F.lit(0)).cast("bigint").alias("uploaded"),
        F.coalesce("archived", F.lit(0)).cast("bigint").alias("archived"),
    )


def template_eligibility(raw_metadata: DataFrame, raw_templates: DataFrame) -> DataFrame:
    """Every metadata row classified by whether its template lets it into the invoicing datasets."""
    current = latest_template_version(raw_templates).select(
        F.col("templateId").alias("_templateId"), "templateName", "clientLevel"
    )
    joined = raw_metadata.join(current, raw_metadata["demandTemplateId"] == current["_templateId"], "left")
    tid = F.col("demandTemplateId")
    status = (
        F.when(tid.isNull() | (tid == ""), F.lit("no_template"))
        .when(F.col("_templateId").isNull(), F.lit("unknown_template"))
        .when(F.col("clientLevel") == "YES", F.lit("client_level"))
        .otherwise(F.lit("eligible"))
    )
    return joined.select("documentId", "demandTemplateId", "templateName", status.alias("status"))
