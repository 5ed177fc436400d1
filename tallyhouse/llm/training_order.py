"""A keyed random order for training: every token sequence gets a slot, and shards hold runs of slots at a fixed stride."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.permutation import permute_all
from tallyhouse.llm.storage import checkpointed, small_frame
from tallyhouse.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8_192
END_OF_DOCUMENT = 0
STRIDE = 2 * (SEQUENCE_TOKENS + 1)
"""Bytes of a stored sequence: its ids and an end token."""
STAGED_SEQUENCES = 64
"""Sequences that are compressed together before they are put in order."""
READ_SEQUENCES = 1_024
"""Sequences that a reader hands on at a time."""


def in_training_order(docs: DataFrame, vocabulary: bytes, key: int, text_column: str = "text") -> DataFrame:
    """Cut all texts into sequences of SEQUENCE_TOKENS ids and place them in a random order under the key.

    Returns slot (0 to the number of sequences, without gaps), shard, row (place in
    the shard) and tokens, the ids as unsigned 16-bit little-endian numbers. Rows
    come range-partitioned and sorted by slot, every shard whole in one partition. Texts follow one another with an end
    token after each; the last sequence of an input split is filled with end tokens.
    Null and empty texts are the end token alone. The vocabulary may have 65,536 ids.

    Texts are tokenised once. The order is computed from a sequence's number, so
    no task needs to see the others' rows to shuffle them.
    """
    cut = docs.select(text_column).mapInArrow(_cutter(vocabulary), "number long, sequences long, packed binary")
    stored = checkpointed(cut.select(F.spark_partition_id().alias("part"), "number", "sequences", "packed"))
    total, starts = 0, []
    for part, sequences in sorted(stored.groupBy("part").agg(F.sum("sequences")).collect()):
        starts.append({"part": part, "before": total})
        total += sequences
    numbered = stored.join(F.broadcast(small_frame(docs.sparkSession, starts, "part int, before long")), "part")
    numbered = numbered.select((F.col("before") + F.col("number")).alias("number"), "packed")

    def permuted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, write = zstandard.ZstdDecompressor(), zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for first, block in zip(*batch.columns, strict=True):
                sequences = np.frombuffer(read.decompress(block.as_py()), "<u2").reshape(-1, SEQUENCE_TOKENS)
                slots = permute_all(first.as_py() + np.arange(len(sequences)), total, key)
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array([write.compress(x.tobytes()) for x in sequences], pa.binary())], ["slot", "packed"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = zstandard.ZstdDecompressor()
        for batch in batches:
            slot = batch.column(0).to_numpy()
            tokens = pa.array([read.decompress(x) for x in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slot // SHARD_SEQUENCES), pa.array(slot % SHARD_SEQUENCES), tokens], ["slot", "shard", "row", "tokens"])

    shard = F.floor(F.col("slot") / SHARD_SEQUENCES)
    ordered = numbered.mapInArrow(permuted, "slot long, packed binary").repartitionByRange(shard).sortWithinPartitions("slot")
    return ordered.mapInArrow(unpacked, "slot long, shard long, row long, tokens binary")


def _cutter(vocabulary: bytes):
    """Cut texts into blocks of sequences: the number of a block's first sequence in its task, how many it has, and their ids."""
    block = STAGED_SEQUENCES * SEQUENCE_TOKENS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, write = encoder(vocabulary), zstandard.ZstdCompressor(level=3)
        held, done = array("I"), 0

        def packed(ids: array) -> pa.RecordBatch:
            nonlocal done
            sequences = len(ids) // SEQUENCE_TOKENS
            done += sequences
            content = write.compress(np.asarray(ids, "<u2").tobytes())
            return pa.RecordBatch.from_arrays([pa.array([done - sequences]), pa.array([sequences]), pa.array([content], pa.binary())], ["number", "sequences", "packed"])

        for batch in batches:
            for text in batch.column(0):
                held.extend(encode(text.as_py()))
                held.append(END_OF_DOCUMENT)
                whole = len(held) // block * block
                for i in range(0, whole, block):
                    yield packed(held[i : i + block])
                del held[:whole]
        if held:
            held.extend([END_OF_DOCUMENT] * (-len(held) % SEQUENCE_TOKENS))
            yield packed(held)

    return cut


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write each shard as one file below path/shard=N.

    Takes the rows as in_training_order returns them: they are written where they
    are, so that tokens are not shuffled twice. Every sequence takes STRIDE bytes:
    its ids and an end token. A reader finds row r of a shard at r times that
    stride, so it can stop and go on anywhere. A lost task is written anew; files
    appear when all are complete.
    """
    rows = ordered.sortWithinPartitions("shard", "row").select("shard", F.col("tokens").cast("string").alias("value"))
    rows.write.partitionBy("shard").option("lineSep", "\0\0").text(path)


def read_shards(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Read what write_shards wrote, from first_slot on: slot, shard, row and tokens.

    Shards before that slot are not opened.
    """
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # nothing was written
        files = files.withColumn("shard", F.lit(0))
    files = files.filter(F.col("shard") >= first_slot // SHARD_SEQUENCES)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(*batch.columns, strict=True):
                start = shard.as_py() * SHARD_SEQUENCES
                stored = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, STRIDE)
                for row in range(max(0, first_slot - start), len(stored), READ_SEQUENCES):
                    tokens = [x[:-2].tobytes() for x in stored[row : row + READ_SEQUENCES]]
                    rows = np.arange(row, row + len(tokens))
                    yield pa.RecordBatch.from_arrays([pa.array(start + rows), pa.array(np.full(len(rows), shard.as_py())), pa.array(rows), pa.array(tokens, pa.binary())], ["slot", "shard", "row", "tokens"])

    return files.select(F.col("shard").cast("long"), "content").mapInArrow(sequences, "slot long, shard long, row long, tokens binary")
