"""Pipeline stages on odd rows: missing and repeated ids, empty texts, and extra columns with the names of helpers."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, col string, uses string, pseudonyms_found string, kept string"


def prose(seed: int) -> str:
    """Made-up text without repetitions."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(80))


def test_stages_on_odd_rows(spark, tmp_path):
    extra = ("a", "b", "c", "d")
    texts = {1: prose(1), 2: prose(2), 3: prose(1) + " end", 4: "", 5: None, 6: prose(6) + " mail jane.doe@example.org"}  # made up for this test
    rows = [(i, text, len(text or ""), *extra) for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[1], (None, prose(9), 0, *extra)], SCHEMA)
    spark.createDataFrame([(2, 1, 0)], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    left, last = [], {}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        found = docs.collect()
        assert docs.columns == [c.split(" ")[0] for c in SCHEMA.split(", ")]
        assert all(tuple(r)[3:] == extra for r in found)
        left.append(sorted(r.doc_id for r in found))
        last |= {r.doc_id: r for r in found}
    assert left[:3] == [[1, 2, 2, 3, 6], [1, 2, 6], [1, 2, 6]] and set(left[3]) <= {1, 2, 6}
    mailed = last[6]
    assert "jane.doe" not in mailed.text and mailed.text.startswith(prose(6)) and mailed.n_chars == len(mailed.text)


def test_stages_on_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
