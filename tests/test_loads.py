"""The demand load: what is stored with it, and what refuses a publish."""

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import loads as LO
from tallyhouse.schemas import RAW_AUDIT, RAW_CASES, RAW_LOAD_METRICS, RAW_METADATA, RAW_TEMPLATES, STAGED_DOCUMENTS, TEMPLATES, TableSpec
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.landed import segment_capped


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_stored_tables_equal_the_builders(spark, small, fresh_warehouse):
    metrics = {r.metricName: r.value for r in jobs.build_metrics(spark, small).collect()}
    wh = Warehouse(spark)
    builders = {RAW_CASES: jobs.build_cases, RAW_METADATA: jobs.build_metadata, RAW_TEMPLATES: jobs.build_templates, RAW_AUDIT: jobs.build_audit}
    for spec, build in builders.items():
        assert rows(wh.read(spec)) == rows(build(spark, small))
    assert metrics["cases_rejected"] == jobs.reject_malformed_documents(spark, small).count()
    assert metrics["metadata_rejected"] == jobs.rejected_metadata(spark, small).count()
    assert {r.metricName: r.value for r in wh.read(RAW_LOAD_METRICS).collect()} == metrics
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):  # the staged items were removed
        wh.stored(STAGED_DOCUMENTS, wh.current(RAW_CASES)[0].split("run=")[1]).count()


def test_each_source_is_parsed_once(spark, small, fresh_warehouse, monkeypatch):
    parsed = []
    write = Warehouse.write

    def watched(self, spec, df, run_id):
        if "parseJson" in df._jdf.queryExecution().optimizedPlan().toString():
            parsed.append(spec.qualified)
        return write(self, spec, df, run_id)

    monkeypatch.setattr(Warehouse, "write", watched)
    jobs.refresh_views(spark, small)
    assert parsed == ["staging.documents", "staging.metadata", "raw.templates", "raw.audit", "curated.verifications"]


def test_one_changed_value_refuses_the_publish(spark, fresh_warehouse):
    spec = TableSpec("raw", "templates_test", TEMPLATES)
    wh = Warehouse(spark)
    built = spark.createDataFrame([("t1", "A", 1, None), ("t2", "B", 1, None)], TEMPLATES)
    run = wh.begin("t")
    count = wh.write(spec, built, run)
    changed = built.withColumn("templateName", F.when(F.col("templateId") == "t1", "X").otherwise(F.col("templateName")))
    changed.write.mode("overwrite").parquet(wh.path(spec, run))
    result = wh.finish("t", run, [spec], {spec.qualified: count})
    assert not result.published and [f.check for f in result.findings if f.failures] == ["content"]


def test_absent_columns_become_null(spark, fresh_warehouse):
    wh = Warehouse(spark)
    spec = TableSpec("raw", "templates_test", TEMPLATES)
    wh.write(spec, spark.createDataFrame([("t1", 2, "x")], "templateId string, version int, other string"), "r")
    assert [tuple(r) for r in wh.stored(spec, "r").collect()] == [("t1", None, 2, None)]


def test_capped_scan_takes_rows_of_every_segment(spark):
    df = spark.range(90).select((F.col("id") % 3).alias("scanSegment"), F.current_timestamp().alias("landedAt"), "id")
    assert [r["count"] for r in segment_capped(df, 25).groupBy("scanSegment").count().collect()] == [5, 5, 5]
    assert segment_capped(df, None).count() == 90
