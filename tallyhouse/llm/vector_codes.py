"""Short codes for embedding vectors: every part of a vector becomes the number of its nearest codebook entry.

Nearest entries are found with a geometric near-neighbour access tree over each
codebook. A tree node keeps some entries as split points and, for every split
point and every subtree, the range of distances between them. A query's distance
to the split points then rules out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
"""Steps of a component between two whole numbers; arithmetic is exact on these steps."""
LARGEST = 1 << 15
"""Vectors hold components below this, so that sums of squares of up to 1,024 components fit into 64 bits."""
PARTS = 4
ENTRIES = 256
ROUNDS = 4
SPLITS = 8
BLOCK_ROWS = 4_096
_MARGIN = 1e-12
"""More than the relative rounding error of a distance."""


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer arrays."""
    largest = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    if 4 * a.shape[1] * largest**2 < 1 << 53:  # doubles hold all sums exactly, and multiply faster
        x, y = a.astype(float), b.astype(float)
        return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


class EntryTree:
    """Exact nearest-entry search; of entries at equal distance, the lowest number is found."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self.children: list[EntryTree | None] = []
        if len(numbers) <= 2 * SPLITS:
            self.numbers, self.points = numbers, entries[numbers]
            return
        chosen = [0]
        nearest = squared_distances(entries[numbers], entries[numbers[:1]])[:, 0]
        while len(chosen) < SPLITS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries[numbers], entries[numbers[chosen[-1:]]])[:, 0])
        self.numbers = numbers[sorted(chosen)]
        self.points = entries[self.numbers]
        rest = np.setdiff1d(numbers, self.numbers)
        distances = squared_distances(entries[rest], self.points)
        home = distances.argmin(1)
        self.low, self.high = np.zeros((2, len(chosen), len(chosen)))
        for child in range(len(chosen)):
            inside = home == child
            if not inside.any():
                self.children.append(None)
                continue
            reach = np.sqrt(distances[inside])
            self.low[:, child], self.high[:, child] = reach.min(0) * (1 - _MARGIN), reach.max(0) * (1 + _MARGIN)
            same = len(chosen) == 1  # all entries are equal: the lowest number is the split point, and no other can be found
            self.children.append(None if same else EntryTree(entries, rest[inside]))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry and its squared distance, for each query."""
        number = np.full(len(queries), np.iinfo(np.int64).max)
        distance = number.copy()
        self._search(queries, np.arange(len(queries)), number, distance)
        return number, distance

    def _search(self, queries: np.ndarray, rows: np.ndarray, number: np.ndarray, distance: np.ndarray) -> None:
        found = squared_distances(queries[rows], self.points)
        home = found.argmin(1)  # numbers ascend, so the first of equals has the lowest
        least, which = found[np.arange(len(rows)), home], self.numbers[home]
        better = (least < distance[rows]) | ((least == distance[rows]) & (which < number[rows]))
        number[rows[better]], distance[rows[better]] = which[better], least[better]
        if not self.children:
            return
        reach = np.sqrt(found)
        for at_home in (True, False):  # the nearest subtree first: what it finds rules out more of the others
            for child, tree in enumerate(self.children):
                open_rows = np.flatnonzero((home == child) == at_home)
                if tree is None or not len(open_rows):
                    continue
                seen, radius = reach[open_rows], np.sqrt(distance[rows[open_rows]])[:, None] * (1 + _MARGIN)
                # Strictly farther only: an entry at the same distance may have a lower number.
                away = (seen * (1 - _MARGIN) - radius > self.high[:, child]) | (seen * (1 + _MARGIN) + radius < self.low[:, child])
                open_rows = open_rows[~away.any(1)]
                if len(open_rows):
                    tree._search(queries, rows[open_rows], number, distance)


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding", parts: int = PARTS) -> DataFrame:
    """Rows whose vector has the usual length and only finite components below LARGEST.

    The usual length is the most frequent one (of equals, the greatest) that can be cut into equal parts.
    """
    vector = F.col(vector_column)
    usable = vectors.filter(vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    length = F.size(vector)
    lengths = usable.filter((length > 0) & (length % parts == 0)).groupBy(length.alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return usable.filter(length == (usual["length"] if usual else -1))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole steps: an array of parts, rows and components."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    steps = np.floor(flat * SCALE).astype(np.int64)
    return steps.reshape(len(column), parts, -1).transpose(1, 0, 2)


def learn_codebooks(
    usable: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks as an array of parts, entries and components, in whole steps.

    They start as the vectors with the smallest ids (rows without id aside). Each
    round moves every entry to the mean of the parts nearest to it, rounded down;
    an entry that is nearest to none stays. Tasks send sums for their rows, so the
    driver gets one number for each component of an entry at any size of the table.
    """
    named = usable.filter(F.col(id_column).isNotNull())
    last = named.select(id_column).orderBy(id_column).limit(entries).agg(F.max(id_column)).first()[0]
    if last is None:
        return np.zeros((parts, 0, 0), np.int64)
    first = named.filter(F.col(id_column) <= last).select(id_column, vector_column).orderBy(id_column, vector_column).limit(entries)
    books = _parts(pa.array([row[1] for row in first.collect()], pa.list_(pa.float64())), parts)
    for _ in range(rounds):
        books = _moved(usable.select(vector_column), books)
    return books


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        sums = np.zeros((parts, entries, width + 1), np.int64)  # the last column counts
        for batch in _small(batches):
            for part, rows in enumerate(_parts(batch.column(0), parts)):
                number, _ = trees[part].nearest(rows)
                np.add.at(sums[part], number, np.column_stack([rows, np.ones(len(rows), np.int64)]))
        flat = sums.ravel()
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat[place])], ["place", "total"])

    found = vectors.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in found.collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(low, BLOCK_ROWS)


def coded(usable: DataFrame, books: np.ndarray, vector_column: str = "embedding") -> DataFrame:
    """Replace the vector by code (an entry's number as two hex digits for each part) and error (the squared distance in steps).

    Both are null where no vector has an id, as there is no codebook then.
    """
    rest = [name for name in usable.columns if name != vector_column]
    if not books.size:
        return usable.select(*rest, F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    kinds = dict(usable.dtypes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for batch in _small(batches):
            numbers, errors = np.empty((len(batch), len(books)), np.uint8), np.zeros(len(batch), np.int64)
            for part, rows in enumerate(_parts(batch.column(len(rest)), len(books))):
                numbers[:, part], distance = trees[part].nearest(rows)
                errors += distance
            codes = [row.tobytes().hex() for row in numbers]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(errors)], [*rest, "code", "error"])

    schema = ", ".join([f"`{name}` {kinds[name]}" for name in rest] + ["code string", "error long"])
    return usable.select(*rest, vector_column).mapInArrow(encode, schema)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
