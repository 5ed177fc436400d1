"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import LINES, SPACED, Block, Words, mix, ngram_hashes, text_blocks

MAX_REPEATED_SHARE = {5: 0.30, 7: 0.28, 10: 0.26}
"""By n-gram length, the largest share of a text's word characters that repeated n-grams may hold."""
MAX_LINE_SHARE = 0.30
"""The largest share of word characters in lines that repeat an earlier line."""
MAX_SYMBOLS_PER_WORD = 0.10
MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]
_MEASURES = [*_COUNTS, *(f"dup_{n}gram_chars" for n in MAX_REPEATED_SHARE)]


def repetition_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document with its id and these counts (long):

    - n_words, word_chars: words (runs without ASCII white space) and their code points
    - n_symbols: characters of ``#*$%&|<>``
    - n_dup_lines, dup_line_chars: lines with a word that equal an earlier line, and their word characters
    - n_repeat_words: words in 3-word windows that occur twice or more, the first included
    - dup_5gram_chars and so on: word characters inside n-grams that occurred before

    Null and empty texts have 0 throughout; repeated rows are measured each.
    Work and memory grow with single texts, never with groups of them.
    """
    wanted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = "id " + dict(wanted.dtypes)["id"] + "".join(f", {x} long" for x in _MEASURES)
    return wanted.mapInArrow(_measure, schema).withColumnRenamed("id", id_column)


def judged(measures: DataFrame) -> DataFrame:
    """Add base_failed (too short, or mostly repeated 3-word windows) and kept (no rule broken)."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_WORDS_PERCENT * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("dup_line_chars") <= MAX_LINE_SHARE * F.col("word_chars"))
    kept &= F.col("n_symbols") <= MAX_SYMBOLS_PER_WORD * F.col("n_words")
    for n, most in MAX_REPEATED_SHARE.items():
        kept &= F.col(f"dup_{n}gram_chars") <= most * F.col("word_chars")
    return measures.withColumn("base_failed", base_failed).withColumn("kept", kept)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        counts = _block_measures(block)
        yield pa.RecordBatch.from_arrays([block.rows.column(0), *(pa.array(counts[x].astype(np.int64)) for x in _MEASURES)], ["id", *_MEASURES])


def _block_measures(block: Block) -> dict[str, np.ndarray]:
    words = block.words(SPACED)
    texts = len(block.first) - 1
    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    chars = points[words.end] - points[words.start]
    count = lambda at, weights=None: np.bincount(at, weights, texts)
    out = {"n_words": count(words.text), "word_chars": count(words.text, chars), "n_symbols": block.sums(_SYMBOLS[block.data])}
    out |= _line_measures(block, words, chars, count)
    found, _ = _repeats(words, 3)
    out["n_repeat_words"] = count(words.text[_covered(found, 3, len(chars))])
    for n in MAX_REPEATED_SHARE:
        inside = _covered(_repeats(words, n)[1], n, len(chars))
        out[f"dup_{n}gram_chars"] = count(words.text[inside], chars[inside])
    return out


def _line_measures(block: Block, words: Words, chars: np.ndarray, count) -> dict[str, np.ndarray]:
    lines = block.words(LINES)
    first, after = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    with_word = after > first
    lines, first, after = Words(*(x[with_word] for x in lines)), first[with_word], after[with_word]
    _, later = _repeats(lines, 1)
    total = np.concatenate([[0], np.cumsum(chars)])
    return {"n_dup_lines": count(lines.text[later]), "dup_line_chars": count(lines.text[later], total[after[later]] - total[first[later]])}


def _repeats(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the n-word windows that occur twice or more in their text; the same without each first occurrence."""
    hashes, at = ngram_hashes(words, n)
    keys = hashes ^ mix(words.text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    later, found = np.zeros(len(at), bool), np.zeros(len(at), bool)
    later[order[1:][same]] = True
    found[order[:-1][same]] = True
    return at[found | later], at[later]


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of the words lie in a window of n words that begins at one of the given."""
    steps = np.bincount(starts, minlength=size + n) - np.bincount(starts + n, minlength=size + n)
    return np.cumsum(steps)[:size] > 0
