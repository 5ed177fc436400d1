"""Bottom-k sketches of texts' shingles: short fingerprints that can be merged and compared.

A sketch is the sorted array of the k smallest hashes of a text's distinct
five-word shingles. All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 64
SHINGLE_WORDS = 5


def with_sketch(frame: DataFrame, text_column: str, name: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Add the sketch of a text column. Texts with fewer words are one shingle; null texts and those without words have an empty sketch."""
    words, shingles = f"_{name}_words", f"_{name}_shingles"
    split = F.filter(F.split(F.coalesce(text_column, F.lit("")), "[ \t\n\x0b\f\r]+"), lambda word: word != "")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    bottom = F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)
    with_words = frame.withColumn(words, split)  # a column of its own, so that it is split once and not for each shingle
    return with_words.withColumn(shingles, F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<long>"))).withColumn(name, bottom).drop(words, shingles)


def merged(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts or parts together, as if all their shingles were in one."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, size)


def resemblance(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated Jaccard similarity of two texts' shingles, from 0 to 1; 1 if both have none."""
    union = merged(one, other, size)
    shared = F.size(F.array_intersect(F.array_intersect(one, other), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles; exact below the sketch's size."""
    place = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / place)


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated fraction of one text's shingles that are in another, from 0 to 1; 1 if it has none."""
    shared = resemblance(part, whole, size) * distinct_shingles(merged(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(part, size)))


def as_text(sketch: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")
