"""Packing documents into training sequences of a fixed length by best fit over the histogram of lengths."""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import checkpointed, with_position
from tallyhouse.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class Run(NamedTuple):
    """Pieces of one length, by rank from first_rank, that fill sequences one after another."""

    length: int
    first_rank: int
    sequence: int
    offset: int
    each: int
    """Pieces of this length in each sequence."""


def plan_packing(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Run]:
    """Place all pieces, longest first, each in the sequence with the least room that suffices.

    Sequences that are filled alike are handled as one group, so the work depends
    on the number of different lengths (size at most), not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    spaces: list[int] = []
    runs: list[Run] = []
    opened = 0

    def keep(space: int, first: int, count: int) -> None:
        if count and space:
            if space not in room:
                spaces.insert(bisect_left(spaces, space), space)
            room.setdefault(space, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                space, first, count = size, opened, -(-left // (size // length))
                opened += count
            else:
                space = spaces[at]
                first, count = room[space].pop()
                if not room[space]:
                    del room[space], spaces[at]
            each = space // length
            full = min(count, left // each)
            rest = min(left - full * each, each - 1) if full < count else 0
            if full:
                runs.append(Run(length, rank, first, size - space, each))
            if rest:
                runs.append(Run(length, rank + full * each, first + full, size - space, rest))
            keep(space - each * length, first, full)
            keep(space - rest * length, first + full, int(rest > 0))
            keep(space, first + full + (rest > 0), count - full - (rest > 0))
            rank, left = rank + full * each + rest, left - full * each - rest
    return runs


def pack(
    docs: DataFrame, vocabulary: bytes, special_tokens: dict[str, int] | None = None, size: int = SEQUENCE_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents, each with an end token, into few sequences of at most size tokens.

    Returns one row for each piece: the id, piece (from 0), start (the document's
    tokens before it), length, ids_crc32 (of its little-endian 32-bit ids),
    sequence_id and offset (its place in the sequence). Only documents longer than
    a sequence are cut; all pieces but the first are then full. Null and empty
    texts are the end token alone; repeated rows are packed each.

    Texts are read once. Pieces then take the planned places by their rank among
    pieces of equal length; the plan has at most some thousand entries at any scale.
    """
    pieces = checkpointed(_pieces(docs, vocabulary, special_tokens, size, id_column, text_column))
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = sorted(plan_packing(histogram, size))
    before, total = {}, 0
    for length in sorted(histogram):
        before[length], total = total, total + histogram[length]
    first = np.array([before[run.length] + run.first_rank for run in runs], np.int64)
    plan = {name: np.array([getattr(run, name) for run in runs], np.int64) for name in ("length", "sequence", "offset", "each")}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column(batch.num_columns - 1).to_numpy()
            run = np.searchsorted(first, position, side="right") - 1
            rank = position - first[run]
            sequence = plan["sequence"][run] + rank // plan["each"][run]
            offset = plan["offset"][run] + rank % plan["each"][run] * plan["length"][run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    schema = ", ".join([f"`{x}` {kind}" for x, kind in pieces.dtypes] + ["sequence_id long", "offset long"])
    return with_position(pieces, "length", id_column, "piece", "ids_crc32").mapInArrow(place, schema)


def _pieces(docs: DataFrame, vocabulary: bytes, special_tokens: dict[str, int] | None, size: int, id_column: str, text_column: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, special_tokens)
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py())
                ids.append(END_OF_DOCUMENT)
                low, high = 0, len(ids) % size or min(size, len(ids))
                piece = 0
                while low < len(ids):
                    source.append(i)
                    rows.append((piece, low, high - low, zlib.crc32(_bytes(ids[low:high]))))
                    low, high, piece = high, high + size, piece + 1
            table = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *(pa.array(table[:, k]) for k in range(4))], [id_column, "piece", "start", "length", "ids_crc32"])

    wanted = docs.select(F.col(id_column), F.col(text_column))
    return wanted.mapInArrow(cut, f"`{id_column}` {wanted.dtypes[0][1]}, piece long, start long, length long, ids_crc32 long")


def _bytes(ids: array) -> bytes:
    return np.asarray(ids, "<u4").tobytes()
