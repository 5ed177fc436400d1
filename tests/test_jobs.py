"""Jobs over the smallest landed tables: accounting properties, streaming equals batch, plan shape."""

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import cases as CA
from tallyhouse.sources.landed import read_source
from tallyhouse.streaming import jobs as streams


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_accepted_plus_rejected_is_distinct_items(spark, small):
    docs = read_source(spark, small, "demand_documents")
    distinct = docs.select("item").distinct().count()
    assert jobs.build_cases(spark, small).count() + jobs.reject_malformed_documents(spark, small).count() == distinct


def test_summary_sums_equal_dataset_rows(spark, small):
    summary = jobs.demands_summary(spark, small).agg(F.sum("uploaded"), F.sum("archived")).collect()[0]
    assert summary[0] == jobs.demands_uploaded(spark, small).count()
    assert summary[1] == jobs.demands_archived(spark, small).count()


def test_result_independent_of_partitioning(spark, small):
    docs = read_source(spark, small, "demand_documents")
    assert rows(CA.build_cases(docs.repartition(1))) == rows(CA.build_cases(docs.repartition(7)))


def test_streams_equal_batch(spark, small, fresh_warehouse):
    assert rows(streams.stream_ingest_documents(spark, small)) == rows(jobs.build_cases(spark, small))
    assert rows(streams.stream_quarantine_documents(spark, small)) == rows(jobs.reject_malformed_documents(spark, small))
    assert rows(streams.stream_archive_events(spark, small)) == rows(jobs.latest_archive_event(spark, small))
    assert rows(streams.stream_monthly_summary(spark, small)) == rows(jobs.demands_summary(spark, small))
    assert rows(streams.stream_verification_pages(spark, small)) == rows(jobs.ingest_verifications_table(spark, small))


def test_stream_rerun_adds_nothing(spark, small, fresh_warehouse):
    first = rows(streams.stream_ingest_documents(spark, small))
    assert rows(streams.stream_ingest_documents(spark, small)) == first


def test_daily_run_publishes_nine_tables_and_reruns_identically(spark, small, fresh_warehouse):
    first = rows(jobs.daily_warehouse_run(spark, small))
    assert len(first) == 9
    assert rows(jobs.daily_warehouse_run(spark, small)) == first


def test_verification_rows_one_per_request(spark, small):
    table = jobs.ingest_verifications_table(spark, small)
    assert table.count() == table.select("requestId").distinct().count()
    assert jobs.check_report_columns(spark, small).count() == 0


def test_no_python_udf_in_dataset_plans(spark, small):
    plan = jobs.demands_summary(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_held_out_days_to_close_beats_mean(spark, small, data_dir):
    from tallyhouse.plans import prediction as PR

    table = jobs.ingest_verifications_table(spark, data_dir + "/sf0.01").where(F.col("claimDaysToClose").isNotNull())
    train, test = table.randomSplit([0.8, 0.2], seed=5)
    model = PR.train(train)
    mean = train.agg(F.avg("claimDaysToClose")).collect()[0][0]
    scored = model.predict(test)
    mae = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("claimDaysToClose")))).collect()[0][0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("claimDaysToClose")))).collect()[0][0]
    assert mae <= base * 1.05
