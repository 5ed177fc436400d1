"""Tables updated by key: only buckets with a changed key are rewritten, and histories grow by what lands."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import history as HI
from tallyhouse.schemas import CASES, CURATED_FIRM_HISTORY, CURATED_UPLOADED, TEMPLATES, TableSpec
from tallyhouse.sinks.warehouse import Buckets, KeyChange, Warehouse

SPEC = TableSpec("raw", "names_by_template", TEMPLATES, key=("templateId", "version"))


def rows(df):
    return sorted(map(str, df.collect()))


def templates(spark, values: dict):
    return spark.createDataFrame([(key, name, 1, None) for key, name in values.items()], TEMPLATES)


def change(spark, warehouse, keys: list, values: dict):
    stored = warehouse.current_buckets(SPEC) or Buckets(8)
    replaced = spark.createDataFrame([(k,) for k in keys], "templateId string")
    return warehouse.replace_keys("t", [KeyChange(SPEC, stored, replaced, templates(spark, values))])


def test_only_buckets_with_a_changed_key_are_rewritten(spark, fresh_warehouse):
    wh = Warehouse(spark)
    values = {f"t{i}": "a" for i in range(40)} | {None: "a"}
    assert change(spark, wh, list(values), values).published
    before = wh.current_buckets(SPEC)
    assert change(spark, wh, ["t3", None, "t4"], {"t3": "b", None: "b", "t5": "not replaced"}).published
    after = wh.current_buckets(SPEC)
    expected = {k: v for k, v in values.items() if k != "t4"} | {"t3": "b", None: "b"}
    assert rows(wh.read(SPEC)) == rows(templates(spark, expected))
    rewritten = {n for n in before.parts if after.parts.get(n) != before.parts[n]}
    assert 1 <= len(rewritten) <= 3 and wh.current(SPEC)[1] == len(expected)
    assert change(spark, wh, [], {}) is None


def test_a_repeated_key_leaves_the_table_as_it_was(spark, fresh_warehouse):
    wh = Warehouse(spark)
    change(spark, wh, ["t1", "t2"], {"t1": "a", "t2": "a"})
    stored = rows(wh.read(SPEC))
    twice = templates(spark, {"t1": "b"}).union(templates(spark, {"t1": "c"}))
    keys = spark.createDataFrame([("t1",)], "templateId string")
    assert not wh.replace_keys("t", [KeyChange(SPEC, wh.current_buckets(SPEC), keys, twice)]).published
    assert rows(wh.read(SPEC)) == stored


def test_all_rows_of_a_table_can_go_only_if_it_may_be_empty(spark, fresh_warehouse):
    wh = Warehouse(spark)
    change(spark, wh, ["t1"], {"t1": "a"})
    assert not change(spark, wh, ["t1"], {}).published
    assert wh.read(SPEC).count() == 1


@pytest.mark.parametrize("cutover", ["2025-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_applied_difference_equals_the_new_dataset(spark, small, fresh_warehouse, cutover):
    changed = jobs.refresh_diff(spark, small, cutover).count()
    assert (changed == 0) == cutover.startswith("2100")
    assert rows(Warehouse(spark).read(CURATED_UPLOADED)) == rows(jobs.demands_uploaded(spark, small))


def case_rows(spark, versions: list[tuple]):
    known = spark.createDataFrame(versions, "documentId string, version int, sendingFirm string")
    return known.select(*[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in CASES.fields])


def periods(versions: list[tuple]) -> list[tuple]:
    """The history by a plain loop over all versions."""
    out = []
    for doc in {d for d, _, _ in versions}:
        found = []
        for version, firm in sorted((v, f) for d, v, f in versions if d == doc):
            if found and found[-1][1] == firm:
                found[-1][3] = version
            else:
                found.append([doc, firm, version, version, False])
        found[-1][4] = True
        out += found
    return sorted(map(str, map(tuple, out)))


def test_history_in_several_landings_equals_one(spark, fresh_warehouse):
    wh = Warehouse(spark)
    draw = random.Random(3)
    versions = [(f"d{d}", v, draw.choice("AB")) for d in range(12) for v in range(1, 7)]
    draw.shuffle(versions)  # so that versions land between stored ones
    for start, end in [(0, 40), (40, 70), (70, 72)]:
        before = wh.current_buckets(CURATED_FIRM_HISTORY)
        found = HI.maintain_firm_history(wh, case_rows(spark, versions[start:end]), 16)
        assert sorted(str(tuple(r)) for r in found.collect()) == periods(versions[:end])
    after = wh.current_buckets(CURATED_FIRM_HISTORY)
    assert len({n for n in after.parts if before.parts.get(n) != after.parts[n]}) <= 2
    HI.maintain_firm_history(wh, case_rows(spark, versions), 16)
    assert wh.current_buckets(CURATED_FIRM_HISTORY) == after
