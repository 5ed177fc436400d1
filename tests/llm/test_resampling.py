"""Resampling against a version that follows the definitions with regular expressions and whole lists."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tallyhouse.llm import resampling as rs


def runs(text, longest=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def buckets(text, longest=1):
    return Counter(zlib.crc32(run.encode()) % 10_000 for run in runs(text, longest))


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_buckets_of_runs_of_words(monkeypatch, piece):
    monkeypatch.setattr(rs, "PIECE_BYTES", piece)
    for text in ("", "  ", "One", "ÉTÉ été, It's 3\x00x\x7fy_z\tend", "a b a b a b a " * 40, "x" * 9_000 + " y", "日本語 \U0001f600 ok"):
        for longest in (1, 2, 4):
            assert rs.count_buckets(text.encode(), longest) == (len(runs(text)), buckets(text, longest))


def test_draw_equals_definition(spark):
    draw = random.Random(6)
    words = [f"word{k}" for k in range(60)]
    texts = {k: " ".join(draw.choices(words[k % 30 :], k=draw.randint(15, 60))) for k in range(-100, 300)} | {900: None, 901: "", 902: "..."}
    target = [" ".join(words[40:]) + " Other", None, "word59 word58"]
    source_sums = sum((buckets(text) for text in texts.values()), Counter())
    target_sums = sum(map(buckets, target), Counter())
    s_all, t_all = source_sums.total(), target_sums.total()
    gain = lambda b: math.floor(1000 * math.log((target_sums[b] + 1) * (s_all + 10_000) / ((source_sums[b] + 1) * (t_all + 10_000))))
    expected = {}
    for k, text in texts.items():
        gains = [gain(b) for b in buckets(text).elements()]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"5:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((-score, k) for k, (n, _, score) in expected.items() if n >= 20)
    rank = {k: place for place, (_, k) in enumerate(able[: 10 * len(able) // 100], 1)}

    docs = spark.createDataFrame([(text, k, 1) for k, text in texts.items()], "text string, doc_id long, score int").repartition(4)
    found = rs.resampled(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=10, seed=5)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == {k: [*x, rank.get(k)] for k, x in expected.items()}


def test_ties_repeated_rows_and_nothing_to_draw(spark):
    text = "the same words " * 10
    target = spark.createDataFrame([("same",)], "text string")
    found = rs.resampled(spark.createDataFrame([(7, text)] * 20 + [(None, None)], "doc_id long, text string"), target, percent=10, seed=1).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 21
    for rows in ([], [(1, "too short")]):
        assert [r["rank"] for r in rs.resampled(spark.createDataFrame(rows, "doc_id long, text string"), target, percent=10, seed=1).collect()] == [None] * len(rows)
