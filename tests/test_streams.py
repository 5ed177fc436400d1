"""Streams over several files and after a stop, publishing at the same time, and long text."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from glob import glob

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.functions.json_text import spaced
from tallyhouse.plans import audit
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.landed import item_digest
from tallyhouse.streaming import jobs as streams
from tallyhouse.streaming.ledger import StreamTables, new_items

SOURCES = ["demand_documents", "demand_metadata", "demand_templates", "document_audit"]


def landed_in_parts(spark, source: str, folder: str, files: int = 3) -> str:
    for name in SOURCES:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(frame) -> list[str]:
    return sorted(map(str, frame.collect()))


def test_monthly_summary_over_many_batches_and_after_a_stop(spark, small, fresh_warehouse, tmp_path, monkeypatch):
    parts = landed_in_parts(spark, small, str(tmp_path / "parts"))
    write_state, calls = StreamTables.write_state, []

    def stop_once(self, name, df, version):
        calls.append(version)
        if len(calls) == 2:
            raise RuntimeError("stopped before the state was stored")
        write_state(self, name, df, version)

    monkeypatch.setattr(StreamTables, "write_state", stop_once)
    with pytest.raises(Exception, match="stopped before"):
        streams.stream_monthly_summary(spark, parts)
    columns = ["month", "sendingFirm", "uploaded", "archived"]
    assert rows(streams.stream_monthly_summary(spark, parts).select(*columns)) == rows(jobs.demands_summary(spark, small).toDF(*columns))


def micro_batches(warehouse: str) -> int:
    return len(glob(f"{warehouse}/streams/*/*/_checkpoint/commits/[0-9]*"))


@pytest.mark.parametrize(
    "stream, source, whole",
    [
        (streams.stream_archive_events, "document_audit", jobs.latest_archive_event),
        (streams.stream_ingest_documents, "demand_documents", jobs.build_cases),
        (streams.stream_quarantine_documents, "demand_documents", jobs.reject_malformed_documents),
        (streams.stream_daily_audit_activity, "document_audit", None),
        (streams.stream_verification_pages, "verify_report_rows", jobs.ingest_verifications_table),
    ],
)
def test_all_files_that_landed_are_taken_at_once(spark, small, fresh_warehouse, tmp_path, stream, source, whole):
    parts = str(tmp_path / "parts")
    spark.read.parquet(f"{small}/{source}.parquet").repartition(5).write.parquet(f"{parts}/{source}.parquet")
    if source == "verify_report_rows":
        spark.read.parquet(f"{small}/verify_fields.parquet").write.parquet(f"{parts}/verify_fields.parquet")
    found = stream(spark, parts)
    assert micro_batches(fresh_warehouse) == 1
    expected = (whole or stream)(spark, small)
    assert rows(found) == rows(expected.select(*found.columns))


def test_monthly_summary_takes_many_files_in_few_batches(spark, small, fresh_warehouse, tmp_path):
    parts = landed_in_parts(spark, small, str(tmp_path / "parts"), files=4)
    found = streams.stream_monthly_summary(spark, parts)
    assert 1 < micro_batches(fresh_warehouse) <= streams.SUMMARY_BATCHES
    assert rows(found) == rows(jobs.demands_summary(spark, small).toDF(*found.columns))


def test_new_items_are_dealt_over_all_partitions_before_they_are_parsed(spark):
    landed = [(f'{{"n":{i % 40}}}', datetime(2024, 1, 1 + i // 40)) for i in range(80)]
    batch = spark.createDataFrame(landed, "item string, landedAt timestamp").coalesce(1)
    seen = batch.where("item = '{\"n\":3}'").select(item_digest(F.col("item")).alias("_digest"))
    found = new_items(batch, seen).select("item", "landedAt", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.item, r.landedAt) for r in found) == sorted(x for x in landed[:40] if x[0] != '{"n":3}')
    assert len({r.task for r in found}) > 1


def test_archive_events_of_one_file_are_parsed_in_many_tasks(spark, small, fresh_warehouse, tmp_path, monkeypatch):
    spark.read.parquet(f"{small}/document_audit.parquet").coalesce(1).write.parquet(f"{tmp_path}/document_audit.parquet")
    classify, tasks = audit.classify_events, []

    def counted(items, keep=None):
        tasks.append(items.select(F.spark_partition_id()).distinct().count())
        return classify(items, keep)

    monkeypatch.setattr(audit, "classify_events", counted)
    streams.stream_archive_events(spark, str(tmp_path))
    assert tasks[0] > 1


def test_jobs_that_log_at_once_lose_no_entry(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: warehouse.log_run(f"run-{i}", "job", "started"), range(12)))
    assert len(warehouse.unfinished_runs("job")) == 12


def test_long_json_strings_are_spaced(spark):
    comment = "x, y:" * 20_000
    found = spark.createDataFrame([(f'{{"a":"{comment}","b":1}}',)], "j string").select(spaced("j")).first()[0]
    assert found == f'{{"a": "{comment}", "b": 1}}'
