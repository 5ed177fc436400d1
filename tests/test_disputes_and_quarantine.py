"""Billing disputes, rejected items and load accounts on small made-up rows."""

import datetime as dt
import json

from tallyhouse import jobs
from tallyhouse.plans import disputes as DI
from tallyhouse.plans import history as HI
from tallyhouse.plans import verifications as VE
from tallyhouse.schemas import AUDIT, RAW_LOAD_COUNTS, RAW_REJECTED_ITEMS, TEMPLATES
from tallyhouse.sinks.warehouse import Warehouse

DAY = dt.datetime(2024, 3, 1)


def test_template_periods(spark):
    rows = [("t", "A", 1, None), ("t", "A", 3, None), ("t", "Client A", 4, None), ("t", "B", 4, None), ("t", "A", None, None), ("", "A", 1, None), ("u", None, 1, None), ("u", None, 2, None)]
    found = HI.template_version_history(spark.createDataFrame(rows, TEMPLATES)).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("t", 1, 3, "A", "NO", False, False),
        ("t", 4, 4, "Client A", "YES", True, False),
        ("t", None, None, "A", "NO", True, True),
        ("u", 1, 2, None, "NO", False, True),
    ]


def test_reopened_after_every_archive(spark):
    seconds = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp())
    archived = spark.createDataFrame([(x, "Acme", DAY) for x in ("a", "a", "b", "c", "d")], "precedentDocumentId string, sendingFirm string, demandArchivedDate timestamp")
    audit = spark.createDataFrame([("1", "b", seconds + 90, "DemandArchived", None, None), ("2", "a", None, "DemandArchived", None, None)], AUDIT)
    event = lambda doc, time, action="DemandUnarchived": (json.dumps({"documentId": doc, "actionType": action, "createdTs": time}),)
    events = [event("a", f"{seconds + 60}.9"), event("b", seconds + 60), event("c", seconds), event("d", "soon"), event("d", seconds + 5, "DemandUnarchivedNot")]
    history = [{"documentStatus": "DocumentReopened", "timestamp": seconds + 30}, {"documentStatus": "DocumentReopened", "timestamp": None}]
    metadata = [(json.dumps({"documentId": "c", "documentStatusHistory": history}),)]
    reopened = DI.reopening_times(spark.createDataFrame(events, "item string"), spark.createDataFrame(metadata, "item string"))
    found = DI.reopened_archived_demands(archived, audit, reopened).collect()
    assert {r.precedentDocumentId: (r.reopenedDate - DAY).seconds for r in found} == {"a": 60, "c": 30} and len(found) == 2


def test_claims_of_several_firms(spark):
    other = dt.datetime(2024, 4, 1)
    rows = [("a", "Acme  Law", " c1", DAY), ("b", "ACME law", "C 1", DAY), ("c", "Bolt", "C1", DAY), ("d", "Bolt", "C1", other), ("e", "Acme", "C2", DAY), ("f", "acme", "C2", DAY), ("g", " ", "C2", DAY), ("h", None, "C2", DAY), ("i", "Bolt", " ", DAY)]
    uploaded = spark.createDataFrame([(*r, "Carrier") for r in rows], "precedentDocumentId string, sendingFirm string, claimNumber string, demandUploadedDate timestamp, recipientCarrier string")
    found = DI.duplicate_uploads_across_firms(uploaded).collect()
    assert sorted((r.precedentDocumentId, r.month, r.claimKey, r.firms, r.documents) for r in found) == [(x, "2024-03", "C1", 2, 3) for x in "abc"]


def test_load_stores_rejects_and_counts(spark, small, fresh_warehouse):
    summary = {r.tableName: r for r in jobs.ingest_demands(spark, small).collect()}
    stored = Warehouse(spark)
    rejected = dict(stored.read(RAW_REJECTED_ITEMS).groupBy("source").count().collect())
    assert rejected.get("documents", 0) == summary["cases"].rowsRejected == jobs.reject_malformed_documents(spark, small).count()
    assert rejected.get("metadata", 0) == summary["metadata"].rowsRejected == jobs.rejected_metadata(spark, small).count()
    assert {r.tableName: r for r in stored.read(RAW_LOAD_COUNTS).collect()} == summary


def test_page_accounts(spark):
    record = lambda value: json.dumps({"36": {"value": value}})
    late = DAY + dt.timedelta(hours=1)
    rows = [(DAY, 0, 0, record(1)), (DAY, 0, 0, record(1)), (DAY, 0, 1, record("2")), (DAY, 0, 2, record("x")), (late, 0, 0, record(2)), (late, 1, 0, record(None)), (late, 1, 1, record(2.5))]
    rows = spark.createDataFrame(rows, "fetchedAt timestamp, pageNo int, rowNo int, record string")
    fields = spark.createDataFrame([(36, "Request Id", "recordid")], "id bigint, label string, fieldType string")
    found = VE.page_accounts(rows, fields).collect()
    assert {(r.fetchedAt, r.pageNo): (r.rowsLanded, r.loaded, r.replaced, r.withoutId) for r in found} == {(DAY, 0): (4, 1, 2, 1), (late, 0): (1, 1, 0, 0), (late, 1): (2, 0, 0, 2)}
    assert VE.distinct_requests(rows, fields) == 2


def test_repeats_compare_numbers_by_value(spark):
    record = lambda value, other: '{"36": {"value": %s}, "7": {"value": %s}}' % (value, other)
    swapped = '{"7": {"value": 100.0}, "36": {"value": "1"}}'
    rows = [record(1, '100'), record(1, '1e2'), record(2, '"a"'), record(2, '"b"'), record(3, '0.1'), record(3, '0.10000000000000001'), record(3, '12345678901234567890'), record(3, '12345678901234567891'), record('"1"', "100"), swapped]
    rows = spark.createDataFrame([(DAY, k, 0, x) for k, x in enumerate(rows)], "fetchedAt timestamp, pageNo int, rowNo int, record string")
    fields = spark.createDataFrame([(36, "Request Id", "recordid")], "id bigint, label string, fieldType string")
    found = {r.requestId: (r.rows, r.distinctRecords) for r in VE.report_repeats(rows, fields).collect()}
    assert found == {1: (4, 2), 2: (2, 2), 3: (4, 3)}
