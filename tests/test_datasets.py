"""The reporting datasets on a hand-worked set of raw rows, and the publish refusal on a repeated key."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.plans import datasets as DS
from tallyhouse.schemas import AUDIT, CASES, METADATA, TEMPLATES, CURATED_ARCHIVED
from tallyhouse.sinks.warehouse import Warehouse

JAN = 1704067200
FEB = 1706745600


def case(doc, version, firm):
    row = {f: None for f in CASES.fieldNames()}
    row.update(documentId=doc, version=version, sendingFirm=firm, matterName=f"{doc} v{version}", assignedCaseCollaborator=[])
    return tuple(row[f] for f in CASES.fieldNames())


def meta(doc, uploaded, archived, template):
    row = {f: None for f in METADATA.fieldNames()}
    row.update(documentId=doc, documentType="Demand", demandUploadedTimeStamp=uploaded, demandArchivedTimeStamp=archived, demandTemplateId=template)
    return tuple(row[f] for f in METADATA.fieldNames())


def tables(spark, extra_audit=()):
    # Made-up raw rows for the hand-worked case.
    cases = spark.createDataFrame(
        [case("d1", 1, "Old Firm"), case("d1", 2, "Acme"), case("d2", 1, "Acme"), case("d3", 1, "Acme"), case("d4", 1, "Acme"), case("d5", 1, None), case("d6", 1, "Acme")],
        CASES,
    )
    metadata = spark.createDataFrame(
        [meta("d1", JAN, FEB, None), meta("d2", JAN, None, "t1"), meta("d3", JAN, None, "t2"), meta("d4", JAN, None, "t9"), meta("d5", JAN, JAN, "")],
        METADATA,
    )
    templates = spark.createDataFrame(
        [("t1", "Standard", 1, None), ("t1", "Client Pack", 2, None), ("t2", "Client Pack", 1, None), ("t2", "Standard", 2, None)], TEMPLATES
    )
    audit = spark.createDataFrame(
        [("a1", "d1", 10, "DemandArchived", "first", None), ("a2", "d1", 20, "DemandArchived", "settled", None), *extra_audit], AUDIT
    )
    return cases, metadata, templates, audit


def test_uploaded_and_archived(spark):
    cases, metadata, templates, audit = tables(spark)
    up = {r.precedentDocumentId: r for r in DS.demands_uploaded(cases, metadata, templates).collect()}
    assert set(up) == {"d1", "d3", "d5"}
    assert up["d1"].sendingFirm == "Acme" and up["d1"].matterName == "d1 v2"
    ar = {r.precedentDocumentId: r for r in DS.demands_archived(cases, metadata, templates, audit).collect()}
    assert set(ar) == {"d1", "d5"}
    assert ar["d1"].lastArchiveReason == "settled" and ar["d5"].lastArchiveReason == "" and ar["d5"].lastArchiveComment == ""
    assert ar["d1"].demandArchivedDate == dt.datetime(2024, 2, 1)


def test_summary_keeps_null_firms_apart(spark):
    cases, metadata, templates, audit = tables(spark)
    up = DS.demands_uploaded(cases, metadata, templates)
    ar = DS.demands_archived(cases, metadata, templates, audit)
    rows = sorted((r.month, r.sendingFirm or "", r.uploaded, r.archived) for r in DS.demands_summary(up, ar).collect())
    assert rows == [("2024-01", "", 0, 1), ("2024-01", "", 1, 0), ("2024-01", "Acme", 2, 0), ("2024-02", "Acme", 0, 1)]


def test_tied_archive_events_block_the_publish(spark, fresh_warehouse):
    cases, metadata, templates, audit = tables(spark, extra_audit=[("a3", "d1", 20, "DemandArchived", "again", None)])
    archived = DS.demands_archived(cases, metadata, templates, audit)
    assert archived.where(F.col("precedentDocumentId") == "d1").count() == 2
    wh = Warehouse(spark)
    result = wh.run("demands_archived", [(CURATED_ARCHIVED, archived)], check_required=False)
    assert not result.published
    assert wh.current(CURATED_ARCHIVED) is None
