"""Invoice adjustments against the summary computed anew for every month's close."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import adjustments as AD
from tallyhouse.plans import audit as AU
from tallyhouse.plans import cases as CA
from tallyhouse.plans import datasets as DS
from tallyhouse.plans import metadata as ME
from tallyhouse.plans import templates as TE
from tallyhouse.plans.loads import DemandSources


def summary(sources, before=None):
    if before:
        sources = sources.where(F.col("landedAt") < F.lit(before))
    cases, metadata, templates = CA.build_cases(sources.documents), ME.build_metadata(sources.metadata), TE.build_templates(sources.templates)
    found = DS.demands_summary(DS.demands_uploaded(cases, metadata, templates), DS.demands_archived(cases, metadata, templates, AU.build_audit(sources.audit)))
    return {(r.month, r.sendingFirm): (r.uploaded, r.archived) for r in found.collect() if r.sendingFirm is not None}


def expected(sources, closes):
    out = {key: ((0, 0), counts) for key, counts in summary(sources).items()}
    for month, close in closes.items():
        for key, counts in summary(sources, close).items():
            if key[0] == month:
                out[key] = (counts, out.get(key, (0, (0, 0)))[1])
    return {key: (*then, now[0] - then[0], now[1] - then[1]) for key, (then, now) in out.items()}


def made_up_sources(spark, seed):
    """Made-up items of a few documents that land, and land again, over four months."""
    draw = random.Random(seed)
    month = lambda m, day=1, hour=0: dt.datetime(2024, m, day, hour)
    seconds = lambda m: int(month(m, draw.randint(1, 28)).replace(tzinfo=dt.timezone.utc).timestamp())
    landed = lambda: draw.choice([month(draw.randint(1, 5), draw.randint(1, 28)), month(draw.randint(2, 5))])
    docs, metas, audits = [], [], []
    for doc in range(40):
        for _ in range(draw.randint(0, 4)):
            item = {
                "documentId": f"d{doc}", "customerId": "c", "version": draw.randint(1, 3), "createdTs": 1, "attachments": [],
                "demandDetails": {"demandResponseRelativeDueDate": 3}, "recipientCarrier": {"carrierCommonName": "x"},
                "claimInfo": {"claimCoverage": "BI", "claimNumber": "1"}, "sendingFirm": {"firmName": draw.choice(["Acme", "Bolt", None])},
            }
            docs.append((json.dumps(item), 0, landed()))
        for _ in range(draw.randint(0, 3)):
            history = [{"documentStatus": "DocumentArchived", "timestamp": seconds(draw.randint(3, 4))}] * draw.randint(0, 1)
            item = {"documentId": f"d{doc}", "documentType": "Demand", "createdTs": draw.choice([None, seconds(draw.randint(1, 4)), seconds(2)]), "demandTemplateId": draw.choice([None, "", "t1", "t2", "t9"]), "documentStatusHistory": history}
            metas.append((json.dumps(item), landed()))
        for k in range(draw.randint(0, 4)):
            audits.append((json.dumps({"auditRecordId": f"{doc}-{k}", "documentId": f"d{doc}", "actionType": "DemandArchived", "createdTs": draw.choice([5, 6, None])}), 0, landed()))
    templates = [(json.dumps({"templateId": t, "templateName": draw.choice(["Client x", "Usual"]), "version": draw.choice([1, 2, None])}), landed()) for t in ("t1", "t1", "t2", "t2")]
    again = lambda rows: rows + [(*row[:-1], landed()) for row in draw.sample(rows, len(rows) // 3)]
    one, two = "item string, scanSegment int, landedAt timestamp", "item string, landedAt timestamp"
    return DemandSources(spark.createDataFrame(again(docs), one), spark.createDataFrame(again(metas), two), spark.createDataFrame(templates, two), spark.createDataFrame(again(audits), one))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_one_run_per_month(spark, seed):
    sources = made_up_sources(spark, seed)
    found = AD.invoice_adjustments(sources.documents, sources.metadata, sources.templates, sources.audit).collect()
    closes = {f"2024-{m:02}": dt.datetime(2024, m + 1, 1) for m in range(1, 5)}
    assert {(r.month, r.sendingFirm): tuple(r)[2:] for r in found} == expected(sources, closes)
    assert any(r.uploadedChange for r in found) and any(r.archivedInvoiced for r in found)


def test_landed_tables(spark, small):
    sources = DemandSources.read(spark, small)
    found = {(r.month, r.sendingFirm): tuple(r)[2:] for r in AD.invoice_adjustments(sources.documents, sources.metadata, sources.templates, sources.audit).collect()}
    now = summary(sources)
    assert {key: (x[0] + x[2], x[1] + x[3]) for key, x in found.items() if x[0] + x[2] or x[1] + x[3]} == now
    for month, close in (("2023-12", dt.datetime(2024, 1, 1)), ("2025-03", dt.datetime(2025, 4, 1))):
        assert {key: x[:2] for key, x in found.items() if key[0] == month and (x[0] or x[1])} == {key: x for key, x in summary(sources, close).items() if key[0] == month}
