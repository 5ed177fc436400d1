"""Packing in groups: first fit against a plain search, and whole documents without padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import group_packing as gp
from tallyhouse.llm import jobs


def plain_first_fit(lengths, size):
    room, out = [], []
    for length in lengths:
        at = next((k for k, space in enumerate(room) if space >= length), len(room))
        room += [size] * (at == len(room))
        room[at] -= length
        out.append(at)
    return out


@pytest.mark.parametrize("count, longest", [(1, 64), (2, 1), (37, 64), (500, 20), (501, 64)])
def test_items_fill_sequences_without_padding(count, longest):
    draw = random.Random(count)
    lengths = sorted((draw.randint(1, longest) for _ in range(count)), reverse=True)
    assert gp.first_fit(lengths, 64) == plain_first_fit(lengths, 64)
    inside, parts = defaultdict(list), defaultdict(list)
    for place in gp.fill_sequences(lengths, 64):
        inside[place.sequence].append((place.offset, place.length))
        parts[place.item].append((place.start, place.length))
    for found, wanted in [*((x, None) for x in inside.values()), *((parts[k], n) for k, n in enumerate(lengths))]:
        at = 0
        for start, length in sorted(found):
            assert start == at and length > 0
            at += length
        assert at == wanted if wanted else at <= 64 and at.bit_count() == 1


def test_documents_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(gp, "GROUP_DOCUMENTS", 10)
    words = "ash birch cedar elm <|endoftext|> \n 日本語 😀".split(" ")
    draw = random.Random(4)
    texts = {k: " ".join(draw.choices(words, k=draw.choice([1, 30, 700, 2500]))) for k in range(40)} | {40: None, 41: "", 42: "a" * 20_000}
    rows = [*texts.items(), (3, texts[3])]  # one row twice
    docs = spark.createDataFrame([(text, k, 0, 0) for k, text in rows], "text string, doc_id long, start long, rest long").repartition(3)
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: np.array([*public.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for k, text in texts.items()}

    found = gp.pack_groups(docs, jobs.corpus_vocabulary(spark), jobs.SPECIAL_TOKENS).collect()
    inside, total = defaultdict(list), defaultdict(int)
    for row in found:
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
        assert row.doc_tokens == len(ids[row.doc_id])
        inside[row.sequence_id].append((row.offset, row.length))
        total[row.doc_id] += row.length
    assert total == {k: len(x) * (1 + (k == 3)) for k, x in ids.items()}
    for places in inside.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048 and at.bit_count() == 1
    assert len({row.sequence_id >> 32 for row in found}) == 5
    assert gp.pack_groups(docs.limit(0), jobs.corpus_vocabulary(spark)).collect() == []
