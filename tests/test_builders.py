"""Builders on hand-built items: accept and reject rules, and the derived columns."""

import json

from pyspark.sql import functions as F

from tallyhouse.plans import audit as AU
from tallyhouse.plans import cases as CA
from tallyhouse.plans import metadata as ME
from tallyhouse.plans import templates as TE


def document(**overrides):
    # A made-up document item for the tests.
    item = {
        "documentId": "d1",
        "customerId": "c1",
        "version": 1,
        "createdTs": 1700000000,
        "demandDetails": {"demandResponseRelativeDueDate": 14},
        "attachments": [{"sourceFileSize": 10, "createdTs": 1700000000}],
        "recipientCarrier": {"carrierCommonName": "Carrier A"},
        "claimInfo": {"claimCoverage": "BI", "claimNumber": {"S": "CLM-1"}, "lossState": "TX", "claimant": {"firstName": "Ann", "lastName": "Lee"}},
        "sendingFirm": {"firmName": "Acme \t", "attorney": {"firstName": "Al", "lastName": None}, "caseManagers": [{"firstName": "Bo", "lastName": "Ray"}]},
        "caseManagementMetadata": json.dumps({"matterName": "Lee v. X", "clientId": {"S": "CL-1"}, "matterId": {"N": "5"}}),
    }
    for k, v in overrides.items():
        if v is KeyError:
            item.pop(k, None)
        else:
            item[k] = v
    return json.dumps(item)


def landed(spark, items):
    return spark.createDataFrame([(i, 0) for i in items], "item string, scanSegment int").withColumn("landedAt", F.current_timestamp())


def test_case_columns(spark):
    row = CA.build_cases(landed(spark, [document()])).collect()[0]
    assert row.sendingFirm == "Acme"
    assert row.claimNumber == "CLM-1"
    assert row.clientId == "CL-1" and row.matterId is None and row.matterName == "Lee v. X"
    assert row.clientName == "Ann Lee" and row.assignedAttorney == "Al" and row.assignedCaseManager is None
    assert row.assignedCaseCollaborator == ["Bo Ray"]
    assert row.recipientCarrier == "Carrier A" and row.version == 1


def test_reject_rules_in_order(spark):
    items = [
        document(attachments=KeyError),
        document(attachments=[]),
        document(customerId=None),
        document(version=None),
        document(demandDetails={"demandResponseRelativeDueDate": "n/a"}),
        document(demandDetails={"demandResponseRelativeDueDate": ""}),
        document(sendingFirm=json.dumps({"firmName": "X"})),
        document(version="2.5"),
    ]
    rows = CA.classify_documents(landed(spark, items)).select("reason", "version").collect()
    reasons = sorted((r.reason or "kept", -1 if r.version is None else r.version) for r in rows)
    assert reasons == sorted(
        [("attachments", 1), ("kept", 1), ("kept", 1), ("version", -1), ("due_date", 1), ("kept", 1), ("firm_name", 1), ("kept", 3)]
    )


def test_identical_items_count_once(spark):
    items = [document(), document(), document(version=2)]
    assert CA.build_cases(landed(spark, items)).count() == 2


def test_metadata_history(spark):
    # Made-up metadata items for the test.
    good = {"documentId": "d1", "documentType": "Demand", "createdTs": 99.5, "documentStatusHistory": [
        {"documentStatus": "DocumentReceived", "timestamp": "123.9"},
        {"documentStatus": "DocumentArchived", "timestamp": 30},
        {"documentStatus": "DocumentArchived", "timestamp": 20},
        {"documentStatus": "DocumentArchived", "timestamp": None},
    ]}
    bad_entry = {"documentType": "Demand", "documentStatusHistory": ["oops"]}
    bad_time = {"documentId": "d3", "documentStatusHistory": [{"documentStatus": "DocumentReceived", "timestamp": "soon"}]}
    not_list = {"documentId": None, "documentStatusHistory": "DocumentArchived"}
    df = spark.createDataFrame([(json.dumps(x),) for x in [good, bad_entry, bad_time, not_list]], "item string")
    built = {r.documentId: r for r in ME.build_metadata(df).collect()}
    assert set(built) == {"d1", None}
    assert built["d1"].receiptAckTimeStamp == 123 and built["d1"].demandArchivedTimeStamp == 20
    assert built["d1"].demandUploadedTimeStamp == 100 and built["d1"].demandTemplatePinnedVersion is None
    assert built[None].demandArchivedTimeStamp is None
    rejected = sorted((r.documentId, r.reason) for r in ME.rejected_metadata(df).collect())
    assert rejected == [("d3", "bad_time"), ("unknown", "bad_entry")]


def test_audit_payloads(spark):
    # Made-up audit items for the test.
    items = [
        {"auditRecordId": "a1", "documentId": "d1", "actionType": "DemandArchived", "createdTs": "10.5", "payload": {"archiveReason": {"S": "Settled"}, "archiveComments": ""}},
        {"auditRecordId": "a2", "documentId": "d1", "actionType": "DemandArchived", "createdTs": 11, "payload": {"archiveReason": {"N": "3"}}},
        {"auditRecordId": "a3", "documentId": "d2", "actionType": "DemandArchived", "createdTs": 12},
        {"auditRecordId": "a4", "documentId": "d2", "actionType": "DemandViewed", "createdTs": 13},
        {"auditRecordId": "a5", "documentId": "d2", "actionType": "DemandArchived", "createdTs": None, "payload": "text"},
    ]
    df = spark.createDataFrame([(json.dumps(x),) for x in items], "item string")
    rows = {r.auditRecordId: r for r in AU.build_audit(df).collect()}
    assert set(rows) == {"a1", "a2", "a3", "a5"}
    assert (rows["a1"].createdTs, rows["a1"].lastArchiveReason, rows["a1"].lastArchiveComment) == (11, "Settled", "")
    assert rows["a2"].lastArchiveReason == '{"N": "3"}' and rows["a2"].lastArchiveComment is None
    assert rows["a3"].lastArchiveReason is None and rows["a5"].lastArchiveReason is None


def test_templates_keep_incomplete(spark):
    # Made-up template items for the test.
    items = [
        {"templateId": "t1", "templateName": "Standard", "version": "2", "defaultDemandConfig": {"b": 1, "a": [1.5]}},
        {"templateId": "", "templateName": "Blank", "version": 1, "defaultDemandConfig": "raw text"},
        {"templateName": "No id"},
    ]
    df = spark.createDataFrame([(json.dumps(x),) for x in items], "item string")
    rows = {r.templateName: r for r in TE.build_templates(df).collect()}
    assert rows["Standard"].version == 2 and json.loads(rows["Standard"].defaultDemandConfig) == {"b": 1, "a": [1.5]}
    assert rows["Blank"].templateId == "" and rows["Blank"].defaultDemandConfig == "raw text"
    assert rows["No id"].templateId is None and rows["No id"].version is None
