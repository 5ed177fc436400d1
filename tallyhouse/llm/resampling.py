"""Drawing documents that resemble a target text, by importance weights over hashed words.

Words come from the bytes of a text: one table of 256 bytes lower-cases A-Z and
turns every separator into a space, and splitting does the rest. A run of words
is hashed by carrying the CRC-32 of its beginning on as the seed of the next word.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import checkpointed, with_position

BUCKETS = 10_000
PIECE_BYTES = 1 << 20
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""Every byte as it counts in words: digits, letters in lower case and all of other alphabets; the rest are separators."""


def text_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, from about PIECE_BYTES at a time so that a long text needs little memory."""
    low = 0
    while low < len(text):
        piece = text[low : low + PIECE_BYTES].translate(WORD_BYTES)
        low += len(piece)
        step = 256
        while low < len(text) and not piece.endswith(b" "):  # go on to the end of the word
            more = text[low : low + step].translate(WORD_BYTES)
            end = more.find(b" ") + 1 or len(more)
            piece += more[:end]
            low, step = low + end, 2 * step
        yield piece.split()


def count_buckets(text: bytes, longest: int = 1) -> tuple[int, Counter[int]]:
    """The number of words, and how many runs of 1 to longest words fall into each bucket."""
    found, held, total = Counter(), [], 0
    for words in text_words(text):
        total += len(words)
        hashes = list(map(crc32, words))
        found.update(hashes)
        if longest > 1:
            kept = len(held)
            words = held + words
            hashes = list(map(crc32, held)) + hashes
            for length in range(2, longest + 1):
                hashes = [crc32(word, crc32(b" ", seed)) for seed, word in zip(hashes, words[length - 1 :])]
                found.update(hashes[max(0, kept - length + 1) :])  # runs that end in the words held were counted before
            held = words[1 - longest :]
    buckets: Counter[int] = Counter()
    for value, count in found.items():
        buckets[value % BUCKETS] += count
    return total, buckets


def bucket_totals(texts: DataFrame, text_column: str = "text", longest: int = 1) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                sums.update(count_buckets(text.as_py() or b"", longest)[1])
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.int64())], ["bucket", "runs"])

    found = texts.select(F.col(text_column).cast("binary")).mapInArrow(totals, "bucket long, runs long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, runs in found.groupBy("bucket").agg(F.sum("runs")).collect():
        out[bucket] = runs
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, every bucket counting once more than found."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())]


def scored(docs: DataFrame, gains: list[int], seed: int, longest: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add n_words, n_features, weight and score to the ids.

    The weight is the mean gain of a text's runs of words, rounded down; texts
    without words have 0. The score adds noise that depends on the seed and the id
    alone, such that the highest scores are a draw without replacement in
    proportion to the exponentials of the weights. A null id counts as empty text.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(1), batch.column(2)):
                words, buckets = count_buckets(text.as_py() or b"", longest)
                features = buckets.total()
                weight = sum(gains[bucket] * count for bucket, count in buckets.items()) // max(1, features)
                chance = int(hashlib.sha256(f"{seed}:{name.as_py() or ''}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296)))
                rows.append((words, features, weight, weight + noise))
            table = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(table[:, k]) for k in range(4))], [id_column, "n_words", "n_features", "weight", "score"])

    wanted = docs.select(F.col(id_column), F.col(id_column).cast("string").alias("_name"), F.col(text_column).cast("binary").alias("_text"))
    return wanted.mapInArrow(score, f"`{id_column}` {wanted.dtypes[0][1]}, n_words long, n_features long, weight long, score long")


def resampled(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20, longest: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Draw a percentage of the documents with at least least_words words, favouring those that resemble the target texts.

    Returns every document's id, n_words, n_features, weight, score and rank (from
    1 by falling score, then rising id; null if not drawn). Repeated rows take
    part once each, null ids before others of equal score.

    All texts are counted, and read once more to be scored. Only drawn documents are put in order.
    """
    gains = bucket_gains(bucket_totals(docs, text_column, longest), bucket_totals(target, text_column, longest))
    known = checkpointed(scored(docs, gains, seed, longest, id_column, text_column))
    long_enough = F.col("n_words") >= least_words
    # Scores are whole numbers of a narrow range, so their histogram is small at any scale.
    histogram = sorted(known.filter(long_enough).groupBy("score").count().collect(), reverse=True)
    wanted = left = percent * sum(count for _, count in histogram) // 100
    lowest = None
    for value, count in histogram:
        if left <= 0:
            break
        lowest, left = value, left - count
    reached = F.lit(False) if lowest is None else long_enough & (F.col("score") >= lowest)
    columns = [id_column, "n_words", "n_features", "weight", "score"]
    ordered = with_position(known.filter(reached).withColumn("_falling", -F.col("score")), "_falling", id_column)
    drawn = ordered.select(*columns, F.when(F.col("position") < wanted, F.col("position") + 1).alias("rank"))
    return drawn.unionByName(known.filter(~reached).select(*columns, F.lit(None).cast("long").alias("rank")))
