"""Packing documents into training sequences by first fit, in many independent groups.

First fit puts each piece, longest first, into the first sequence with room for
it. A tournament tree over the sequences' room finds that one: every node holds
the greater room of its two children.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_DOCUMENTS = 8_192


class Place(NamedTuple):
    item: int
    start: int
    length: int
    sequence: int
    offset: int


def first_fit(lengths: list[int], size: int) -> list[int]:
    """The sequence of each item, given longest first."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * leaves)
    out = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < length
        out.append(node - leaves)
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return out


def fill_sequences(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[Place]:
    """Place items of up to size tokens such that no sequence needs padding.

    After first fit, the emptiest sequences are taken apart: their items, cut where
    needed, fill the gaps of the others. What is left, less than one sequence, is
    cut into sequences whose lengths are powers of two.
    """
    order = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    contents: dict[int, list[int]] = {}
    for item, sequence in zip(order, first_fit([lengths[item] for item in order], size)):
        contents.setdefault(sequence, []).append(item)
    used = {sequence: sum(lengths[item] for item in items) for sequence, items in contents.items()}
    kept = sorted(contents, key=lambda sequence: -used[sequence])
    gaps, loose, rest = sum(size - tokens for tokens in used.values()), [], 0
    while rest < gaps:
        sequence = kept.pop()
        loose += contents[sequence]
        rest += used[sequence]
        gaps -= size - used[sequence]

    out = []
    for sequence in kept:
        offset = 0
        for item in contents[sequence]:
            out.append(Place(item, 0, lengths[item], sequence, offset))
            offset += lengths[item]
    slots = [(sequence, used[sequence], size - used[sequence]) for sequence in kept if used[sequence] < size]
    powers = [1 << bit for bit in reversed(range(size.bit_length())) if (rest - gaps) >> bit & 1]
    slots += [(len(lengths) + number, 0, length) for number, length in enumerate(powers)]
    item, start = 0, 0
    for sequence, offset, space in slots:
        while space:
            length = min(space, lengths[loose[item]] - start)
            out.append(Place(loose[item], start, length, sequence, offset))
            offset, space, start = offset + length, space - length, start + length
            if start == lengths[loose[item]]:
                item, start = item + 1, 0
    return out


def pack_groups(
    docs: DataFrame, vocabulary: bytes, special_tokens: dict[str, int] | None = None, size: int = SEQUENCE_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents, each with an end token, into sequences of size tokens, or of fewer if their number is a power of two.

    Returns one row for each piece: the id, start (the document's tokens before it),
    length, ids_crc32 (of its little-endian 32-bit ids), doc_tokens, sequence_id and
    offset (its place in the sequence). Null and empty texts are the end token
    alone; repeated rows are packed each.

    Texts are read once. Whole sequences of a long document stand alone. The rest of
    each document, shorter than a sequence, is dealt at random to groups of about
    GROUP_DOCUMENTS documents, so a group needs little memory whatever the texts.
    """
    wanted = docs.select(F.col(id_column), F.col(text_column))
    id_field = f"`{id_column}` {wanted.dtypes[0][1]}"
    stored = np.dtype("<u2" if max(vocabulary.count(b"\n"), *(special_tokens or {}).values(), 0) < 1 << 16 else "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, special_tokens)
        for batch in batches:
            source, rows, rests = [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py())
                ids.append(END_OF_DOCUMENT)
                ids = np.asarray(ids, "<u4")
                for low in range(0, len(ids), size):
                    piece = ids[low : low + size]
                    whole = len(piece) == size
                    source.append(i)
                    rows.append((low, len(piece), crc32(piece.tobytes()), len(ids)))
                    rests.append(None if whole else piece.astype(stored).tobytes())
            table = np.array(rows, np.int64).reshape(-1, 4)
            columns = [batch.column(0).take(pa.array(source, pa.int64())), *(pa.array(table[:, k]) for k in range(4)), pa.array(rests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "start", "length", "ids_crc32", "doc_tokens", "rest"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = TaskContext.get().partitionId() << 32
        alone, rests = 0, []
        for batch in batches:
            whole = batch.column(5).is_null()
            pieces, rest = batch.filter(whole), batch.filter(pa.compute.invert(whole))
            if len(pieces):
                numbers = np.arange(alone, alone + len(pieces))
                alone += len(pieces)
                yield pa.RecordBatch.from_arrays([*pieces.columns[:5], pa.array(first_sequence + numbers), pa.array(np.zeros(len(pieces), np.int64))], names)
            if len(rest):
                rests.append(rest)
        if rests:
            group = pa.Table.from_batches(rests).combine_chunks().to_batches()[0]
            starts, lengths, checks, tokens = (group.column(k).to_pylist() for k in (1, 2, 3, 5))
            places = fill_sequences(lengths, size)
            rows = []
            for item, start, length, sequence, offset in places:
                check = checks[item]
                if length < lengths[item]:
                    check = crc32(np.frombuffer(tokens[item], stored)[start : start + length].astype("<u4").tobytes())
                rows.append((starts[item] + start, length, check, first_sequence + alone + sequence, offset))
            table = np.array(rows, np.int64)
            source = pa.array([place.item for place in places])
            start, length, check, sequence, offset = (pa.array(table[:, k]) for k in range(5))
            yield pa.RecordBatch.from_arrays([group.column(0).take(source), start, length, check, group.column(4).take(source), sequence, offset], names)

    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    pieces = wanted.mapInArrow(cut, f"{id_field}, start long, length long, ids_crc32 long, doc_tokens long, rest binary")
    # Dealt in turn after sorting by hash: groups are equally large, and a lost task deals its rows alike.
    groups = pieces.repartition(max(1, -(-docs.count() // GROUP_DOCUMENTS)))
    return groups.mapInArrow(pack, f"{id_field}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
