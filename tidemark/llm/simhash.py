"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; a bit is set if it is set in more than half of
the XXH64 hashes (seed 42) of the document's shingles. Two fingerprints link
if at most ``max_bits`` bits differ, and linked documents form groups.

Equal fingerprints collapse to one row before the search, so groups of exact
copies cost nothing. Fingerprints at most three bits apart agree on one of
four blocks of 16 bits, which gives the first split into shards. A shard
with more than ``shard_limit`` fingerprints is split further by distance to
vantage points: a fingerprint belongs to one side of the boundary and is also
looked up on the other side if it lies within ``max_bits`` of it. Inside a
shard a vantage-point tree finds the exact pairs, and only one link per
fingerprint leaves the task. Groups are joined up across shards afterwards.

Texts without words (null and empty ones too) have fingerprint zero and link
like any other; texts with fewer words than a shingle count as one shingle.
Null ids come last when a group is named or its first document kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import SPACE, Texts, Words, blocks, mix, spread
from tidemark.llm.components import connected_components
from tidemark.llm.contamination import row_key
from tidemark.llm.tables import read, written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Documents with more shingles are summed in parts, as a 16-bit counter must not overflow.
PART = 60_000
LANES = np.uint64(0x0001000100010001)
COMPARE_AT_ONCE = 1 << 20
VANTAGE_POINTS = mix(np.arange(1, 65, dtype=np.uint64))


def fingerprints(column: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    texts = Texts.of(column)
    # One blank after each word, so that a shingle is one piece of the data.
    space = SPACE[texts.data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    before = np.concatenate(([0], np.cumsum(keep)))
    words = Words.of(texts, lower=True)
    data = np.where(space, np.uint8(32), words.data)[keep].tobytes()
    start, end = before[words.start], before[words.end]
    n_words = np.diff(words.first)
    count = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    opening = spread(words.first[:-1], count)
    closing = opening + np.repeat(np.minimum(width, n_words), count) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], SEED) for a, b in
                       zip(start[opening].tolist(), end[closing].tolist())], dtype=np.uint64)
    return majority_bits(hashes, count)


def majority_bits(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The bits set in over half of each run of ``count`` hashes; zero for an empty run."""
    out = np.zeros(len(count), dtype=np.uint64)
    if not len(hashes):
        return out
    parts = -(-count // PART)
    owner = np.repeat(np.arange(len(count)), parts)
    first = np.cumsum(count) - count
    cuts = np.repeat(first, parts) + PART * spread(np.zeros(len(parts), np.int64), parts)
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, cuts)
        for lane in range(0, 64, 16):
            ones = np.bincount(owner, (sums >> np.uint64(lane)) & np.uint64(0xFFFF), len(count))
            out |= (2 * ones > count).astype(np.uint64) << np.uint64(shift + lane)
    return out


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def near_pairs(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of points at most ``max_bits`` apart, by a vantage-point tree.

    Each step splits the points at the median distance to one of them. By the
    triangle inequality a point can only have partners on a side if its
    distance to the vantage point reaches that side within ``max_bits``.
    """
    everything = np.arange(len(points))
    waiting = [(everything, everything)]
    while waiting:
        home, asking = waiting.pop()
        if len(home) > 64 and len(asking):
            vantage = points[home[len(home) // 2]]
            at_home, at_asking = (distance(points[x], vantage).astype(int) for x in (home, asking))
            middle = int(np.median(at_home))
            near = at_home <= middle
            if not near.all():
                waiting.append((home[near], asking[at_asking <= middle + max_bits]))
                waiting.append((home[~near], asking[at_asking > middle - max_bits]))
                continue
        step = max(1, COMPARE_AT_ONCE // max(1, len(home)))
        for i in range(0, len(asking), step):
            some = asking[i:i + step]
            a, b = np.nonzero(distance(points[some][:, None], points[home][None, :]) <= max_bits)
            a, b = some[a], home[b]
            yield a[a < b], b[a < b]


def local_roots(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For every point the smallest index reachable over links among these points."""
    root = np.arange(len(points))
    for a, b in near_pairs(points, max_bits):
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
    return root


def shard_rows(points: np.ndarray, block: int, levels: np.ndarray, max_bits: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Shard numbers of one block's keys, and the point of each row.

    ``levels`` is how often a key's points are split at a vantage point;
    points near a boundary get a row on either side.
    """
    key = (points >> np.uint64(16 * block)) & np.uint64(0xFFFF)
    row, shard = np.arange(len(points)), mix(key + np.uint64(block << 16))
    for level in range(int(levels.max(initial=0))):
        far = distance(points[row], VANTAGE_POINTS[level]).astype(int) - 32
        split = levels[row] > level
        both = split & (far > -max_bits) & (far <= max_bits)
        side = (1 + (far > 0)).astype(np.uint64)
        # Other keys keep their number, whatever else is in the batch.
        shard = np.concatenate((np.where(split, mix(shard + side), shard),
                                mix(shard[both] + np.uint64(3) - side[both])))
        row = np.concatenate((row, row[both]))
    return shard, row


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, shard_limit: int = 50_000,
                      task_rows: int = 200_000) -> DataFrame:
    """Links (src, dst) that connect all fingerprints at most ``max_bits`` apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("four blocks find differences of at most three bits")
    keys = F.expr("explode(transform(sequence(0, 3), b -> "
                  "b * 65536 + (shiftrightunsigned(fingerprint, 16 * b) & 65535)))")
    sizes = distinct.select(keys.alias("key")).groupBy("key").count()
    crowded = sizes.where(F.col("count") > shard_limit).toPandas()  # of 4 x 65,536 keys at most
    splits = np.zeros((4, 1 << 16), dtype=np.int64)
    splits.ravel()[crowded["key"].astype(int)] = np.minimum(
        np.ceil(np.log2(crowded["count"].astype(float) / shard_limit)).astype(int), 60)
    parts = max(1, 4 * distinct.count() // task_rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for block in range(4):
                key = (points >> np.uint64(16 * block)) & np.uint64(0xFFFF)
                shard, row = shard_rows(points, block, splits[block][key], max_bits)
                yield pa.RecordBatch.from_pydict({
                    "part": (shard % np.uint64(parts)).astype(np.int64),
                    "shard": shard.view(np.int64), "fingerprint": points[row].view(np.int64)})

    def search(part: pa.Table) -> pa.Table:
        shard, points = (part.column(name).to_numpy() for name in ("shard", "fingerprint"))
        order = np.argsort(shard, kind="stable")
        shard, points = shard[order], points[order].view(np.uint64)
        edge = np.concatenate(([0], np.flatnonzero(shard[1:] != shard[:-1]) + 1, [len(shard)]))
        links = []
        for low, high in zip(edge[:-1], edge[1:]):
            if high - low > 1:
                some = points[low:high]
                root = local_roots(some, max_bits)
                moved = root != np.arange(len(root))
                if moved.any():
                    links.append((some[moved], some[root[moved]]))
        src, dst = (np.concatenate([x[i] for x in links]) if links else np.zeros(0, np.uint64)
                    for i in (0, 1))
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return (distinct.mapInArrow(deal, "part long, shard long, fingerprint long")
            .groupBy("part").applyInArrow(search, "src long, dst long"))


def near_duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, row_key, fingerprint, component_id and first_key.

    component_id is the group's smallest id; first_key is the row key of the
    document with that id.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("row_key"),
                 pa.array(fingerprints(block.column("text"), width).view(np.int64))],
                names=["doc_id", "row_key", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
                            F.col("text").cast("string").alias("text"))
    marked = written(rows.mapInArrow(task, "doc_id long, row_key long, fingerprint long"),
                     "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    distinct = written(marked.groupBy("fingerprint").agg(first.alias("first")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("fingerprint", "root").join(groups, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"),
        F.col("first.row_key").alias("first_key"))
    return marked.join(named, "fingerprint").select(
        "doc_id", "row_key", "fingerprint", "component_id", "first_key")


def without_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """The first document of every group, with the same columns.

    Of rows that repeat both id and text, one stays at most.
    """
    keys = written(near_duplicate_groups(documents, width, max_bits).groupBy("row_key").agg(
        F.min("first_key").alias("first_key"), F.count("*").alias("copies")), "row_keys")
    rows = documents.select(F.struct("*").alias("row"),
                            row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    kept = rows.join(keys.where("row_key <> first_key or copies > 1").select("row_key"),
                     "row_key", "left_anti").select("row")
    repeated = keys.where("row_key = first_key and copies > 1").select("row_key")
    if not repeated.isEmpty():
        # Copies are combined inside a task first, so many of them do not meet in one.
        kept = kept.union(rows.join(repeated, "row_key", "left_semi").groupBy("row_key")
                          .agg(F.first("row").alias("row")).select("row"))
    return kept.select(*(F.col(f"row.`{name}`") for name in documents.columns))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")
