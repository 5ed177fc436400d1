"""Vector codes against plain all-pairs searches and sums."""

import math

import numpy as np
import pytest

from tallyhouse.llm import vector_codes as vc
from tallyhouse.llm.storage import with_total


@pytest.mark.parametrize("spread", [1, 3, 500, 1 << 24])
def test_tree_finds_the_nearest_entry_with_the_lowest_number(spread):
    random = np.random.default_rng(spread)
    for entries in (1, 7, 90, 256):
        book = random.integers(-spread, spread + 1, (entries, 4))
        queries = np.concatenate([random.integers(-spread, spread + 1, (300, 4)), book])
        number, distance = vc.EntryTree(book).nearest(queries)
        plain = ((queries[:, None] - book[None]) ** 2).sum(2)
        assert (number == plain.argmin(1)).all() and (distance == plain.min(1)).all()


def expected_codes(rows, parts=4, entries=256, rounds=4):
    """The same codes by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    out = {i: ["", 0] for i, _ in kept}
    books = []
    for part in range(parts):
        points = np.array([v[part * width : (part + 1) * width] for _, v in kept])
        book = points[:entries].copy()
        for step in range(rounds + 1):
            distance = ((points[:, None] - book[None]) ** 2).sum(2)
            number = distance.argmin(1)
            if step < rounds:
                for k in set(number):
                    book[k] = points[number == k].sum(0) // (number == k).sum()
        for (i, _), k, d in zip(kept, number, distance.min(1)):
            out[i] = [out[i][0] + f"{k:02x}", out[i][1] + int(d)]
        books.append(book)
    return out, np.array(books)


def test_codes_equal_all_pairs_comparison(spark):
    random = np.random.default_rng(3)
    vectors = np.float32(random.normal(0, 0.01, (700, 8)))
    vectors[350:400] = vectors[:50]  # repeated vectors give equal distances
    good = [(int(i), [float(x) for x in v]) for i, v in zip(random.permutation(700) - 100, vectors)]
    odd = [(9001, None), (9002, []), (-9003, [None] * 8), (-9004, [math.nan] * 8), (-9005, [0.0] * 7 + [math.inf]), (-9006, [1e30] * 8), (-9007, [0.5] * 4)]
    table = spark.createDataFrame([(v, i, "x") for i, v in good + odd], "embedding array<float>, vec_id long, error_ string").repartition(5)
    usable = vc.usable_vectors(table)
    books = vc.learn_codebooks(usable)
    codes, expected_books = expected_codes(good)
    assert (books == expected_books).all()
    found = vc.coded(usable, books)
    assert found.columns == ["vec_id", "error_", "code", "error"]
    assert {row[0]: [row[2], row[3]] for row in found.collect()} == codes


def test_tables_without_usable_vectors(spark):
    for rows, count in (([], 0), ([(1, None)], 0), ([(None, [0.5] * 4)], 1)):
        usable = vc.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        found = vc.coded(usable, vc.learn_codebooks(usable)).collect()
        assert [row["code"] for row in found] == [None] * count


def test_totals_of_frequent_rare_and_null_keys(spark):
    rows = [("often", 1)] * 3000 + [(None, 2)] * 1500 + [(f"rare{i // 2}", i) for i in range(200)]
    expected = {}
    for key, value in rows:
        expected[key] = expected.get(key, 0) + value
    found = with_total(spark.createDataFrame(rows, "k string, v long"), "k", "v", "total").collect()
    assert sorted(map(str, found)) == sorted(map(str, (type(found[0])(k=k, v=v, total=expected[k]) for k, v in rows)))
