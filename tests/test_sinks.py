"""Publishing and export: a refused run leaves the previous snapshot; CSV keeps NULL apart from ''."""

import tempfile
import time

from tallyhouse.schemas import TEMPLATES, TableSpec
from tallyhouse.sinks import warehouse
from tallyhouse.sinks.csv_export import read_csv, write_csv
from tallyhouse.sinks.warehouse import Warehouse

SPEC = TableSpec("raw", "templates_test", TEMPLATES, key=("templateId",), required=("templateId",))


def test_refused_run_keeps_previous_snapshot(spark, fresh_warehouse):
    wh = Warehouse(spark)
    good = spark.createDataFrame([("t1", "A", 1, None), ("t2", "B", 1, None)], TEMPLATES)
    assert wh.run("t", [(SPEC, good)]).published
    repeated = spark.createDataFrame([("t1", "A", 1, None), ("t1", "C", 2, None)], TEMPLATES)
    result = wh.run("t", [(SPEC, repeated)])
    assert not result.published
    assert sorted(r.templateName for r in wh.read(SPEC).collect()) == ["A", "B"]
    empty = spark.createDataFrame([], TEMPLATES)
    assert not wh.run("t", [(SPEC, empty)]).published


def test_unfinished_run_is_detected(spark, fresh_warehouse):
    wh = Warehouse(spark)
    run_id = wh.begin("load")
    assert wh.unfinished_runs("load") == [run_id]
    wh.log_run(run_id, "load", "abandoned")
    assert wh.unfinished_runs("load") == []


def test_only_dead_runs_are_resumed(spark, fresh_warehouse, monkeypatch):
    monkeypatch.setattr(warehouse, "LEASE_SECONDS", 2)
    running, resuming = Warehouse(spark), Warehouse(spark)
    alive, dead, stuck = (running.begin("load") for _ in range(3))
    running.release(dead)
    running._leases[stuck].stop()  # its lease file stays, but nothing renews it
    time.sleep(2.5)
    assert resuming.unfinished_runs("load") == [alive, dead, stuck]
    assert resuming.dead_runs("load") == [dead, stuck]
    running.log_run(alive, "load", "published")
    assert resuming.unfinished_runs("load") == [dead, stuck]


def test_csv_round_trip(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    # Made-up rows: NULL, empty text, a comma, a quote, a line break and padding.
    df = spark.createDataFrame([(None, "", "a,b", 'say "hi"', "two\nlines", " a ", " ")], "a string, b string, c string, d string, e string, f string, g string")
    write_csv(df, path)
    assert [tuple(r) for r in read_csv(spark, path, df.columns).collect()] == [(None, "", "a,b", 'say "hi"', "two\nlines", " a ", " ")]
