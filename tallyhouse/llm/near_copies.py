"""Groups of documents whose sets of word shingles are nearly equal, found exactly.

Two sets link when their Jaccard similarity is at least 0.8. All documents order
their shingles alike: rare ones first, then frequent ones. Sets that link share
something early in that order, so only a prefix of each set is indexed: rare
shingles one by one, frequent ones as pairs within classes, for which the prefix is
extended. Documents that meet in the index are compared whole.

A large family of near copies would meet in all its pairs. Its members are therefore
compared with one of them first, the hub, which most of them link with. Of two others
that aren't both linked with the hub, one differs from it by more than a link allows.
They can only link if they share over half of what sets the other one apart from the
hub, so the family is indexed once more by these differences (see differences_of).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import checkpointed
from tallyhouse.llm.words import SPACED_FOLDED, mix, ngram_hashes, text_blocks

SHINGLE_WORDS = 5
PERCENT = 80
FREQUENT_SHINGLES = 1 << 20
"""At most so many shingles count as frequent, those in the most documents."""
MIN_FREQUENT = 32
"""A shingle in fewer documents never counts as frequent."""
PROFILE_BITS = 256
DIRECT = 32
"""Members of buckets up to this size are compared pair by pair."""
FILTER_BITS = 1 << 23

_COUNT_AT = 1 << 22


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows of text with the sorted hashes of their distinct shingles. A text with fewer words is one shingle; one without words has none."""
    for block in text_blocks(batches):
        words = block.words(SPACED_FOLDED)
        hashes, at = ngram_hashes(words, SHINGLE_WORDS)
        texts = len(block.first) - 1
        bounds = np.searchsorted(words.text[at], np.arange(texts + 1))
        first_word = np.searchsorted(words.text, np.arange(texts + 1))
        sets = []
        for i in range(texts):
            count = first_word[i + 1] - first_word[i]
            if 0 < count < SHINGLE_WORDS:
                places = np.arange(count, dtype=np.uint64) + np.uint64(count << 8)
                whole = np.add.reduce(mix(words.hash[first_word[i] : first_word[i + 1]] ^ mix(places)))
                sets.append(mix(np.array([whole], np.uint64)))
            else:
                ordered = np.sort(hashes[bounds[i] : bounds[i + 1]])
                sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered)
        yield block.rows, sets


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(mix(np.array([np.add.reduce(mix(shingles ^ np.uint64(0x632BE59BD9B4E019))) + np.uint64(len(shingles))]))[0].view(np.int64))


def linked_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: its id, n_shingles, and component_id, the smallest id that links lead to, its own included.

    Null and empty texts have no shingles and link with nothing. Rows with the
    same id count as one document, whose smallest component is returned. Groups of
    equal sets are handled as one node, and the members of near-equal groups are
    compared with one hub first, so that no group is expanded into all its pairs.
    Documents that are still apart afterwards are compared pair by pair in small
    buckets, and in large ones where they differ from the hub in the same way.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.dtypes[0][1]
    read = checkpointed(texts.mapInArrow(_describe, f"id {id_type}, n int, node long, profile binary, outline binary, shingle long, times long"))
    described = read.filter("times is null").select("id", "n", "node", "profile", "outline")
    nodes = described.filter("n > 0").groupBy("node").agg(*(F.first(x).alias(x) for x in ("n", "profile", "outline")))
    index = texts.select("text").mapInArrow(_indexer(_frequent_shingles(read)), "signature long, node long").repartition("signature").distinct()
    signature = Window.partitionBy("signature")
    met = index.withColumn("members", F.count("*").over(signature)).withColumn("bucket", F.sum(F.xxhash64("node").bitwiseAND((1 << 40) - 1)).over(signature))
    buckets = checkpointed(met.filter("members > 1").select(F.xxhash64("bucket", "members").alias("bucket"), "members", "node").distinct())

    met_often = buckets.groupBy("node").agg(F.sum("members").alias("met"))
    hubs = checkpointed(buckets.join(met_often, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("node")))
    members = buckets.join(nodes.drop("outline"), "node")
    near = _linked(_pairs(_meetings(members.join(hubs, ["bucket", "node"]), members, F.col("a.node") != F.col("b.node"))), nodes, texts)
    groups = _groups(buckets.select("node").distinct(), near)
    grouped = checkpointed(buckets.join(groups, "node").join(hubs.withColumnRenamed("node", "hub"), "bucket"))
    hub_group = F.max(F.when(F.col("node") == F.col("hub"), F.col("group")))
    state = grouped.groupBy("bucket", "members").agg(F.min("group").alias("low"), F.max("group").alias("high"), hub_group.alias("hub_group"))
    open_buckets = grouped.join(state.filter("low < high").select("bucket", "hub_group"), "bucket")
    in_hub_group = F.count_if(F.col("group") == F.col("hub_group"))
    family = (F.col("members") > DIRECT) & ((4 * in_hub_group >= F.col("members")) | (F.col("members") > 32 * DIRECT))
    kinds = open_buckets.groupBy("bucket", "members").agg(family.alias("family")).select("bucket", "family")
    unsettled = checkpointed(open_buckets.join(kinds, "bucket").select("bucket", "node", "group", "hub", "family"))

    sides = nodes.drop("outline")
    direct = unsettled.filter("not family").select("bucket", "node", "group").join(sides, "node")
    differing = _differences(unsettled.filter("family and node != hub").select("node", "hub").distinct(), texts).join(groups, "node").join(sides, "node")
    met_directly = _meetings(direct, direct, F.col("a.group") < F.col("b.group"))
    met_by_difference = _meetings(differing.filter("far"), differing.filter("close"), F.col("a.group") != F.col("b.group"))
    apart = _linked(_pairs(met_directly).union(_pairs(met_by_difference)), nodes, texts)
    ends = [groups.select(F.col("node").alias(x), F.col("group").alias(f"group_{x}")) for x in "ab"]
    bridges = apart.join(ends[0], "a").join(ends[1], "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct()
    joined = _groups(bridges.select(F.col("a").alias("node")).union(bridges.select("b")).distinct(), bridges)
    joined = joined.select(F.col("node").alias("group"), F.col("group").alias("whole"))
    groups = groups.join(joined, "group", "left").select("node", F.coalesce("whole", "group").alias("group"))

    named = described.join(groups, "node", "left").withColumn("group", F.coalesce("group", F.when(F.col("n") > 0, F.col("node"))))
    smallest = named.filter("n > 0").groupBy("group").agg(F.min("id").alias("smallest"))
    result = named.join(smallest, "group", "left").groupBy("id").agg(F.max("n").cast("long").alias("n_shingles"), F.min(F.coalesce("smallest", "id")).alias("component_id"))
    return result.withColumnRenamed("id", id_column)


def _pairs(meetings: DataFrame) -> DataFrame:
    return meetings.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that link, each once."""
    return checkpointed(_verified(checkpointed(_alike(pairs.distinct(), nodes)), texts))


def differences_of(shingles: np.ndarray, hub: np.ndarray) -> tuple[np.ndarray, int, int]:
    """What sets a set apart from its family's hub, in an order that the family shares, and how much of it to index.

    Let x and y link, and let x not link with the hub. By the triangle inequality
    for the number of differing shingles, x and y then share more than half of y's
    differences, but for a small term for the sizes. The first shared one is thus
    among the first ``far`` differences of x and the first ``close`` ones of y.
    ``far`` is 0 for a set that links with the hub. Shingles that the hub lacks come
    first, as few others have them.
    """
    added, removed = np.setdiff1d(shingles, hub, True), np.setdiff1d(hub, shingles, True)
    size, most, total = len(added) + len(removed), 100 - PERCENT, 100 + PERCENT
    shared = (total * size + most * (len(hub) - len(shingles))) // (2 * total) + 1
    linked = total * size <= most * (len(hub) + len(shingles))
    far = 0 if linked else size + 1 - max(1, size - most * len(shingles) // PERCENT)
    return np.concatenate([added, removed]), far, size + 1 - shared


def _differences(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Buckets of family members by their differences from a hub."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, hub, x, y in zip(*(batch.column(i) for i in range(4)), strict=True):
                found, far, close = differences_of(*(np.asarray(z.values).view(np.uint64) for z in (x, y)))
                count = max(far, close)
                at = np.arange(count)
                name = mix(found[:count] ^ mix(np.array([hub.as_py()], np.int64).view(np.uint64)))
                columns = [pa.array(name.view(np.int64)), pa.array(np.full(count, node.as_py(), np.int64)), pa.array(at < far), pa.array(at < close)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "node", "far", "close"])

    both = _with_sets(pairs.toDF("a", "b"), texts).select("a", "b", "x", "y")
    return checkpointed(both.mapInArrow(index, "bucket long, node long, far boolean, close boolean"))


def _parities(shingles: np.ndarray, bits: int) -> bytes:
    """For each of some bits, whether the shingles that fall on it are odd in number."""
    return np.packbits((np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text with its set's size, name and parities, and rows with how often the task saw a shingle."""
    names = ["id", "n", "node", "profile", "outline", "shingle", "times"]
    held: list[np.ndarray] = []
    waiting, kind = 0, pa.null()

    def repeated() -> pa.RecordBatch:
        ordered = np.sort(np.concatenate(held))
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        times = np.diff(np.append(starts, len(ordered)))
        often = times > 1
        empty = [pa.nulls(int(often.sum()), x) for x in (kind, pa.int32(), pa.int64(), pa.binary(), pa.binary())]
        return pa.RecordBatch.from_arrays([*empty, pa.array(ordered[starts][often].view(np.int64)), pa.array(times[often])], names)

    for rows, sets in shingle_sets(batches):
        kind = rows.schema.field(0).type
        outlines = [_parities(s, 1 << max(6, len(s).bit_length())) for s in sets]
        columns = [pa.array([len(s) for s in sets], pa.int32()), pa.array([set_key(s) for s in sets], pa.int64())]
        columns += [pa.array([_parities(s, PROFILE_BITS) for s in sets], pa.binary()), pa.array(outlines, pa.binary())]
        yield pa.RecordBatch.from_arrays([rows.column(0), *columns, pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.int64())], names)
        held += sets
        waiting += sum(map(len, sets))
        if waiting > _COUNT_AT:
            yield repeated()
            held, waiting = [], 0
    if held:
        yield repeated()


def _frequent_shingles(read: DataFrame) -> np.ndarray:
    """Shingles in many documents, sorted; FREQUENT_SHINGLES at most.

    Tasks count first and leave out what they saw once, so a shingle can be taken
    for rarer than it is. That costs time at most: any division into rare and
    frequent gives the same links.
    """
    seen = read.filter("times is not null").groupBy("shingle").agg(F.sum("times").alias("times")).filter(F.col("times") > MIN_FREQUENT)
    seen = checkpointed(seen.withColumn("level", F.floor(4 * F.log2("times"))))
    least, left = 0, FREQUENT_SHINGLES
    for level, count in sorted(seen.groupBy("level").count().collect(), reverse=True):
        left -= count
        if left < 0:
            least = level + 1
            break
    found = seen.filter(F.col("level") >= least).select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _indexer(frequent: np.ndarray):
    maybe = np.zeros(1 << 22, bool)
    maybe[(frequent & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
    packed = np.packbits(maybe)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.unpackbits(packed).astype(bool)
        seen: set[int] = set()
        for _, sets in shingle_sets(batches):
            new = {key: s for s in sets if (key := set_key(s)) not in seen}  # equal sets have equal signatures
            seen.update(new)
            signatures = [signatures_of(s, frequent, maybe) for s in new.values()]
            nodes = np.repeat(np.array(list(new), np.int64), [len(x) for x in signatures])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *signatures]).view(np.int64)), pa.array(nodes)], ["signature", "node"])

    return index


def signatures_of(shingles: np.ndarray, frequent: np.ndarray, maybe: np.ndarray) -> np.ndarray:
    """What a set is indexed by, such that linked sets that differ have a signature in common.

    At most e shingles of a set are missing from a linked one. A prefix of e + 1
    rare shingles therefore holds a common one. If there are fewer, frequent
    shingles are added, dealt into classes by hash, until the prefix without one
    shingle of each class is still longer than e: then two shingles of some class
    are common. The number of classes follows the set's size; a set uses those for
    its own size and for one larger by a quarter, so linked sets agree on one.
    """
    size = len(shingles)
    if size < 2:
        return shingles[:0]  # links only with equal sets, which are one node
    missing = size - -(-size * PERCENT // 100)
    common = maybe[(shingles & np.uint64(len(maybe) - 1)).astype(np.int64)]
    if common.any():
        at = np.flatnonzero(common)
        found = shingles[at]
        common[at] = np.searchsorted(frequent, found, "right") > np.searchsorted(frequent, found)
    rare = shingles[~common]
    if len(rare) > missing:
        return rare[: missing + 1]
    often = shingles[common]
    out = [rare]
    for classes in {_classes(size), _classes(size * 100 // PERCENT)}:
        dealt = ((often >> np.uint64(23)) % np.uint64(classes)).astype(np.int64)
        members: dict[int, list[int]] = {}
        left = missing + 1 - len(rare)
        for shingle, k in zip(often.tolist(), dealt.tolist(), strict=True):
            left -= k in members
            members.setdefault(k, []).append(shingle)
            if left <= 0:
                break
        pairs = np.array([pair for group in members.values() for pair in combinations(group, 2)], np.uint64).reshape(-1, 2)
        out.append(mix(pairs[:, 0] * np.uint64(3) + mix(pairs[:, 1] + np.uint64(classes))))
    return np.concatenate(out)


def _classes(size: int) -> int:
    return 1 << max(0, (size // 4).bit_length() - 1)


def _meetings(left: DataFrame, right: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Members of a bucket that can link by their sizes and by the parity profiles of their sets.

    Each profile bit is the parity of the shingles that fall on it, so two sets
    differ in at least as many shingles as their profiles differ in bits.
    """
    words = [F.conv(F.hex(F.substring(F.col(f"{side}.profile"), 1 + 8 * i, 8)), 16, -10).cast("long") for i in range(PROFILE_BITS // 64) for side in "ab"]
    apart = sum(F.bit_count(x.bitwiseXOR(y)) for x, y in zip(words[::2], words[1::2]))
    n, m = F.col("a.n"), F.col("b.n")
    sizes = (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n + m))
    return left.alias("a").join(right.alias("b"), (F.col("a.bucket") == F.col("b.bucket")) & condition & sizes, how)


def _alike(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose outlines, parities over as many bits as a set has shingles or more, differ little enough for a link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = batch.column(2).to_numpy()
            close = [_differing_bits(x, y) <= n for x, y, n in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), most, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("outline").alias(f"outline_{name}"))
    most = F.floor((100 - PERCENT) * (F.col("n_a") + F.col("n_b")) / (100 + PERCENT))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", most.alias("most"), "outline_a", "outline_b").mapInArrow(compare, "a long, b long")


def _differing_bits(one: bytes, other: bytes) -> int:
    x, y = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose sets really link."""
    both = _with_sets(pairs, texts).select("a", "b", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("sizes"))
    return both.filter((100 + PERCENT) * F.col("common") >= PERCENT * F.col("sizes")).select("a", "b")


def _with_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs with their sets x and y. Texts are read again, and only sets that a filter of fixed size lets through are sent on."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).select(F.col("node").bitwiseAND(FILTER_BITS - 1).alias("bit"))
    words = ends.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toArrow()
    wanted = np.zeros(FILTER_BITS // 64, np.int64)
    wanted[words.column(0).to_numpy()] = words.column(1).to_numpy()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in shingle_sets(batches):
            keys = np.array([set_key(s) for s in found], np.int64)
            bit = keys & (FILTER_BITS - 1)
            at = np.flatnonzero((wanted[bit >> 6] >> (bit & 63)) & 1)
            yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array([found[i].view(np.int64) for i in at], pa.list_(pa.int64()))], ["node", "shingles"])

    known = checkpointed(texts.select("text").mapInArrow(sets, "node long, shingles array<long>").dropDuplicates(["node"]))
    first, second = known.select(F.col("node").alias("a"), F.col("shingles").alias("x")), known.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b")


def _groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Name each node's connected component by its smallest node.

    Every round takes the smallest name among neighbours and then the name of that
    name's node, so long chains shrink quickly.
    """
    edges = checkpointed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    names = nodes.select("node", F.col("node").alias("group"))
    while True:
        heard = edges.join(names, edges["b"] == names["node"]).groupBy("a").agg(F.min("group").alias("heard"))
        lower = names.join(heard, names["node"] == heard["a"], "left").select("node", F.col("group").alias("before"), F.least("group", "heard").alias("group"))
        lower = checkpointed(lower)
        via = lower.select(F.col("node").alias("group"), F.col("group").alias("next"))
        stepped = checkpointed(lower.join(via, "group", "left").select("node", "before", F.least("group", "next").alias("group")))
        if not stepped.filter(F.col("group") != F.col("before")).limit(1).count():
            return stepped.select("node", "group")
        names = stepped.select("node", "group")
