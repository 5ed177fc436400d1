"""Corpus operators against brute-force versions, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import extraction, fingerprints, jobs, licenses, mixing, near_copies, packing, pseudonyms, repetition, training_order
from tallyhouse.llm.permutation import permute, permute_all
from tallyhouse.llm.tokens import encoder, read_vocabulary

WORDS = "ash birch cedar elm fir gum hazel ivy juniper larch maple oak pine rowan spruce teak willow yew".split()


def made_up(count: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(count))


def edited(text: str, every: int) -> str:
    return " ".join(f"changed{i}" if i % every == 0 else word for i, word in enumerate(text.split(" "), 1))


LONG = made_up(30_000, 0)
BASE = made_up(400, 1)
TEXTS = [
    None, "", " \n\t ", "one", "One", "one two three", "ONE two\nthree", BASE, BASE, BASE.upper(), edited(BASE, 90), edited(BASE, 45), edited(BASE, 15),
    made_up(60, 2), made_up(60, 2) + "\n" + made_up(60, 2), "d'été  naïve  日本語 \U0001f600 <|endoftext|>", "a b a b a b a b a b a b", LONG, LONG + " end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, id string, node string").cache()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repetition_counts(docs):
    found = {r.doc_id: r for r in repetition.judged(repetition.repetition_measures(docs)).collect()}
    for i, text in enumerate(TEXTS):
        words = words_of(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
    assert found[7].kept and not found[14].kept and not found[0].kept


def shingles(text):
    words = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(docs):
    sets = [shingles(text) for text in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.linked_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(sets))}
    assert group[10] == 7 and group[5] == group[6]


def test_a_family_of_near_copies_is_not_compared_in_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(5)

    def edited(words, edits):  # random words, made up for the test
        words = list(words)
        for at in draw.choice(len(words), edits, replace=False):
            words[at] = f"w{draw.integers(1 << 40)}"
        return words

    base = edited([""] * 500, 500)
    near = [edited(base, k % 5) for k in range(120)]
    far = [edited(base, 14 + k % 3) for k in range(70)]
    family = [*near, *far, *(edited(x, 2) for x in far[:10])]  # the last ones link with far ones alone
    bridge = edited(base, 9)
    family += [bridge, edited(bridge, 8)]  # linked with the others through the bridge
    sets = [shingles(" ".join(x)) for x in family]
    group = list(range(len(sets)))
    linked = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if 100 * len(x & y) >= 80 * len(x | y)]
    for _ in range(9):
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])

    alike, compared = near_copies._alike, []

    def counted(pairs, nodes):
        compared.append(pairs.count())
        return alike(pairs, nodes)

    monkeypatch.setattr(near_copies, "_alike", counted)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(family)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.linked_groups(docs).collect()} == dict(enumerate(group))
    assert len(set(group)) > 60
    assert sum(compared) < 10 * len(family)


def test_linked_sets_share_a_signature_whatever_is_frequent():
    draw = np.random.default_rng(3)
    for size in (2, 3, 5, 9, 40, 333):
        for share in (0.0, 0.5, 0.95, 1.0):
            one = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
            missing = (len(one) - -(-len(one) * 80 // 100))
            other = np.sort(np.delete(one, draw.choice(len(one), missing, replace=False)))
            frequent = np.sort(draw.choice(one, int(share * len(one)), replace=False))
            maybe = np.ones(1 << 10, bool)
            both = [set(near_copies.signatures_of(s, frequent, maybe).tolist()) for s in (one, other)]
            assert len(one) == len(other) or both[0] & both[1] or len(other) < 2


def test_packing_is_whole_and_tight(docs, vocabulary):
    rows = packing.pack(docs, vocabulary, jobs.SPECIAL_TOKENS).collect()
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, set()).add((r.piece, r.start, r.length, r.ids_crc32))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*public.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for _, start, length, crc in pieces[i]:
            assert crc == zlib.crc32(ids[start : start + length].tobytes())
        assert sum(x[2] for x in pieces[i]) == len(ids)
    for inside in places.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    size = packing.SEQUENCE_TOKENS
    least = max(-(-sum(r.length for r in rows) // size), sum(2 * r.length > size for r in rows))  # two longer halves never share a sequence
    assert len(places) == least


def test_permutations_are_one_to_one():
    for bound in (1, 2, 10, 1000):
        assert sorted(permute_all(np.arange(bound), bound, 7).tolist()) == list(range(bound))
        assert sorted(permute(x, bound, b"k") for x in range(bound)) == list(range(bound))


def test_training_order_round_trip(docs, vocabulary, tmp_path):
    ordered = training_order.in_training_order(docs, vocabulary, key=5).cache()
    rows = ordered.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    want = Counter()
    for text in [*TEXTS, TEXTS[7]]:
        want.update([*encoder(vocabulary)(text), 0])
    found = Counter(np.frombuffer(b"".join(bytes(r.tokens) for r in rows), "<u2").tolist())
    assert all(found[k] == n for k, n in want.items() if k)
    training_order.write_shards(ordered, str(tmp_path / "shards"))
    stored = next((tmp_path / "shards" / "shard=0").glob("part-*")).read_bytes()
    stride = 2 * (training_order.SEQUENCE_TOKENS + 1)
    assert all(stored[r.row * stride :][: stride - 2] == bytes(r.tokens) for r in rows)


def test_training_order_job_stores_shards(spark, docs, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD_SEQUENCES", 16)
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    store = Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")) / "corpus" / "shards"
    before = set(store.glob("run=*"))
    rows = sorted(jobs.training_order_sequences(spark, str(tmp_path)).collect())
    (run,) = set(store.glob("run=*")) - before
    shards = -(-len(rows) // 16)
    assert shards > 2 and len(list(run.glob("shard=*/part-*"))) == shards
    wanted = training_order.in_training_order(spark.read.parquet(str(tmp_path / "documents.parquet")), vocabulary, key=1)
    assert rows == sorted(wanted.collect()) and [r.slot for r in rows] == list(range(len(rows)))
    assert sorted(training_order.read_shards(spark, str(run), first_slot=21).collect()) == rows[21:]
    training_order.write_shards(wanted.limit(0), str(tmp_path / "none"))
    assert training_order.read_shards(spark, str(tmp_path / "none")).count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # All personal data here is made up for the test.
    text = "mail jo.doe9@mail7.example.com, call +1 (017) 555-7713, card 4111 1111 1111 1111, from 97.51.17.173, born 1980-02-29; version 2.0 of 12 parts"
    frame = spark.createDataFrame([(1, text, "x"), (2, f"again {text}", "x"), (3, None, "x"), (4, "", "x"), (5, "clean 3.5", "x")], "doc_id long, text string, kind string")
    first, second, null, empty, clean = (r.text for r in pseudonyms.pseudonymised(frame, b"key").orderBy("doc_id").collect())
    for value in ("jo.doe9@mail7", "555-7713", "4111 1111 1111 1111", "97.51.17.173", "1980-02-29"):
        assert value not in first
    assert second == f"again {first}" and (null, empty, clean) == (None, "", "clean 3.5") and first.endswith("version 2.0 of 12 parts")
    card = re.search(r"card ([\d ]{19})", first)[1].replace(" ", "")
    assert pseudonyms._luhn_digit(card[:-1]) == card[-1]


def test_pseudonyms_of_phone_numbers_and_dates_in_all_formats():
    # All numbers and dates here are made up for the test.
    for text in ("+47 22 12 34 56", "+65 6123 4567", "+91 9876543210", "+44 7911123456", "+44 (0)20 7946 0958", "+6561234567", "+67712345", "+1 (017) 555-7713", "017 555 7713"):
        counts = Counter()
        new = pseudonyms.pseudonymise(f"call {text}, or write", b"key", counts)
        assert counts == {"phone": 1} and text not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {text}, or write")
        assert not re.match(r"\+\d+ ", text) or new.startswith(f"call {text.split(' ')[0]} ")
    day = pseudonyms.pseudonymise("1984-03-12", b"key")
    assert pseudonyms.pseudonymise("at 1984-03-12T10:00Z", b"key") == f"at {day}T10:00Z"
    new = date.fromisoformat(day)
    for text, form in (("12 March 1984", "%d %B %Y"), ("March 12, 1984", "%B %d, %Y"), ("12-Mar-1984", "%d-%b-%Y"), ("1984 Mar 12", "%Y %b %d")):
        assert pseudonyms.pseudonymise(f"born {text}.", b"key") == f"born {new.strftime(form)}."
    assert re.fullmatch(r"the \d+(st|nd|rd|th) of [A-Z]+ \d{4}", pseudonyms.pseudonymise("the 12th of MARCH 1984", b"key"))
    for text in ("31 February 1984", "12 marches 1984", "in March 1984", "1 + 2000 of 12"):
        assert pseudonyms.pseudonymise(text, b"key") == text


def test_mixing_reaches_targets(spark):
    rows = [(i, made_up(40, i) + (" vile rot" if i % 4 == 0 else ""), "bad" if i % 4 == 0 else "good") for i in range(400)]
    frame = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, domain string")
    mixed = mixing.mix(frame.select("doc_id", "text"), frame.select("doc_id", "domain"), {"good": 0.95, "bad": 0.05})
    good, bad = mixed.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("shares")[i]) for i in range(2))).first()
    assert abs(bad / (good + bad) - 0.05) < 0.005 and mixed.count() == 401
    assert mixing.mix(frame.limit(0).select("doc_id", "text"), frame.limit(0).select("doc_id", "domain"), {"good": 1.0}).count() == 0


def test_mixing_repeats_scarce_domains(spark, tmp_path, monkeypatch):
    rows = [(i, made_up(40, i) + (" vile rot" if i % 10 == 0 else " fine"), "bad" if i % 10 == 0 else "good") for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    targets = {"good": 0.5, "bad": 0.5}
    mixed = mixing.mix(frame.select("doc_id", "text"), frame.select("doc_id", "domain"), targets)
    found = {r.doc_id: r for r in mixed.collect()}
    tokens = lambda kind, how: sum(found[i][how] * found[i].n_tokens for i, _, domain in rows if domain == kind)
    for how in ("rate", "uses"):
        assert abs(tokens("bad", how) / (tokens("good", how) + tokens("bad", how)) - 0.5) < 0.02
    assert all(found[i].uses == 1 for i, _, domain in rows if domain == "good")
    frame.selectExpr("doc_id", "int(domain = 'bad') toxic", "1 quality").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(jobs, "DOMAIN_SHARES", {"clean": 0.5, "toxic": 0.5})
    drawn = Counter(r.doc_id for r in corpus_pipeline.target_shares(spark, frame.select("doc_id", "text"), str(tmp_path)).collect())
    assert drawn == {i: r.uses for i, r in found.items() if r.uses}


def test_sketches_estimate_and_merge(spark):
    one, other = made_up(2000, 8), made_up(2000, 9)
    frame = spark.createDataFrame([(one, f"{one} {other}"), (None, ""), ("a b", "a b")], "x string, y string")
    frame = fingerprints.with_sketch(fingerprints.with_sketch(frame, "x", "s", 256), "y", "t", 256)
    s, t = F.col("s"), F.col("t")
    big, empty, equal = frame.select(fingerprints.resemblance(s, t, 256), fingerprints.containment(s, t, 256), fingerprints.distinct_shingles(t, 256), fingerprints.merged(s, t, 256) == t).collect()
    assert abs(big[0] - 0.5) < 0.12 and big[1] > 0.8 and abs(big[2] / 3996 - 1) < 0.25 and big[3]
    assert empty[0] == equal[0] == 1.0


def test_licence_spans(spark):
    notice = licenses.NOTICES["mit-text"]
    frame = spark.createDataFrame([(1, f"{BASE} {notice.upper()} {BASE}"), (2, "the Apache\nLicense and apache license"), (3, None), (4, BASE)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_spans(frame).collect()}
    assert [(x.label, x.start) for x in found[1].spans] == [("mit-text", 400)] and found[1].n_words == 800 + len(notice.split())
    assert sorted(x.start for x in found[2].phrases) == [1, 4]
    assert found[3].n_words == 0 and not found[4].spans and not found[4].phrases


def test_licence_spans_need_the_deciding_words(spark):
    work, program = licenses.NOTICES["gpl-3.0"], licenses.NOTICES["gpl-header"]
    texts = {
        work: ["gpl-3.0"], work.replace("3", "2"): ["gpl-2.0"], work.replace("3", "7"): [], work.replace("License,", "License (GPL),"): ["gpl-3.0"],
        work.replace("GNU", "GNU Lesser"): ["lgpl-3.0"], work.replace("GNU", "GNU Affero"): ["agpl-3.0"],
        program: ["gpl-header"], program.replace("GNU", "GNU Affero"): ["agpl-header"], program.replace("GNU", "GNU Lesser"): ["lgpl-header"], program.replace("This program", "This tool"): ["gpl-header"],
        "Licensed under the Apache License, Version 2.1": [], "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"], "Licensed under CC BY-NC 4.0": ["cc-by-nc-4.0"], "Licensed under CC BY-NC 4.1": [],
    } | {text: [label] for label, text in licenses.NOTICES.items()}
    frame = spark.createDataFrame([(text, f"{BASE} {text} {BASE}") for text in texts], "doc_id string, text string")
    assert {r.doc_id: [x.label for x in r.spans] for r in licenses.license_spans(frame).collect()} == texts


def test_main_text_of_pages(spark):
    # A made-up page.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><article><h1>A  title</h1>
    <p>First &amp; long paragraph with a <b>bold</b> word, as people write them.<p>Second one, x&lt;y, is just as long as the first one was.</p><div class="ad">Buy now</div></article>
    <section class="comments"><p>What a great article, I liked it so much.</p></section><footer>&copy; someone</footer><script>var a = "<p>no</p>"</script>"""
    frame = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x")], "page_id long, html string, text string")
    texts = [r.text for r in extraction.with_main_text(frame, extraction.learn_costs(frame)).orderBy("page_id").collect()]
    assert texts == ["A title First & long paragraph with a bold word, as people write them. Second one, x<y, is just as long as the first one was.", "", ""]


def test_minimum_cut_equals_trying_all():
    draw = random.Random(4)
    for _ in range(40):
        excess = [draw.uniform(-3, 3) for _ in range(7)]
        edges = [(i, i + 1, draw.uniform(0, 2)) for i in range(6)]
        cost = lambda keep: sum(-x if x < 0 and k else x if x > 0 and not k else 0 for x, k in zip(excess, keep)) + sum(w for a, b, w in edges if keep[a] != keep[b])
        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert abs(cost(extraction.minimum_cut(excess, edges)) - best) < 1e-6
