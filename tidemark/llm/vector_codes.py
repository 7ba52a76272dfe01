"""Compressing vectors to short codes with exact integer arithmetic.

Every component becomes an integer, floor(``scale`` * x), and every vector is
cut into equal parts. A codebook per part is fitted by a few rounds of
nearest-entry assignment and averaging (product quantisation). Results do not
depend on partitioning, machines or the order of rows: all sums and distances
are exact integers.

The distances come from matrix products, which are fast only on floating-point
numbers. Integers are therefore broken into limbs of so few bits that every
sum of products stays below 2**53, where doubles are exact. The products of the
limbs are put together again as 64-bit integers, or as unbounded ones where a
table's largest component asks for it. Of equally near entries the first wins.

Vectors that are null or hold null, NaN or infinite components are left out.
Vectors shorter than the longest one, or than a multiple of the number of
parts, count as filled up with zeros. A table with fewer vectors than entries
gets a codebook of that many entries. Rows with equal ids are vectors of their
own; those without an id come last when the first entries are chosen. An empty
table gives no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, written

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
EXACT_BITS = 53
#: Rows whose distances to all entries are in memory at once.
BLOCK_ROWS = 2048
HEX = np.array([b"%02x" % i for i in range(256)])
LONG_MAX = (1 << 63) - 1


@dataclass
class Limbs:
    """How the integers of one table are broken up: ``count`` limbs of ``bits`` bits, lowest first.

    All limbs but the highest are non-negative. ``kind`` is the type in which
    squared distances fit.
    """

    bits: int
    count: int
    kind: type

    @classmethod
    def for_table(cls, width: int, largest: int) -> Limbs:
        bits = (EXACT_BITS - width.bit_length()) // 2
        fits = width * (2 * largest) ** 2 < LONG_MAX
        return cls(bits, max(1, -(-largest.bit_length() // bits)), np.int64 if fits else object)

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """The limbs of whole numbers, given as doubles or as unbounded integers."""
        limbs = []
        for _ in range(self.count - 1):
            high = values // (1 << self.bits)
            limbs.append((values - high * (1 << self.bits)).astype(np.float64))
            values = high
        return [*limbs, values.astype(np.float64)]

    def join(self, products: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
        """The sum of exact products, each with the number of limbs it is shifted by."""
        return sum(x.astype(np.int64).astype(self.kind) * (1 << self.bits * shift)
                   for shift, x in products)


class Codebooks:
    """The entries of all parts, shape (parts, entries, width), and distances to them."""

    def __init__(self, entries: np.ndarray, limbs: Limbs):
        self.entries, self.limbs = entries, limbs
        self.split = [x.transpose(0, 2, 1) for x in limbs.split(entries)]
        self.squares = (entries * entries).sum(axis=2).astype(limbs.kind)[:, None, :]

    def nearest(self, vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For limbs of shape (parts, rows, width): nearest entry and squared distance per part."""
        pairs = [(i, x, j) for i, x in enumerate(vectors) for j in range(self.limbs.count)]
        dots = self.limbs.join((i + j, x @ self.split[j]) for i, x, j in pairs)
        own = self.limbs.join((i + j, np.einsum("prw,prw->pr", x, vectors[j])) for i, x, j in pairs)
        distance = self.squares - 2 * dots
        code = distance.argmin(axis=2)
        return code, own + np.take_along_axis(distance, code[:, :, None], axis=2)[:, :, 0]

    def sha256(self) -> str:
        """Checksum of all components as decimal numbers, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """The vectors as whole numbers of shape (parts, rows, width), filled up with zeros."""
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    filled = np.zeros((len(column), parts * width))
    filled[np.arange(parts * width) < length[:, None]] = np.floor(scale * values)
    return filled.reshape(len(column), parts, width).transpose(1, 0, 2)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and vector of the rows whose vectors have only finite components."""
    vector = F.col("vector")
    limit = F.lit(float("inf"))
    finite = (F.array_max(vector) < limit) & (F.array_min(vector) > -limit)
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                           F.col("embedding").cast("array<double>").alias("vector"))
            .where(vector.isNotNull() & (F.size(F.array_compact(vector)) == F.size(vector))
                   & F.coalesce(finite, F.lit(True))))


def move_entries(vectors: DataFrame, books: Codebooks, scale: int) -> Codebooks:
    """Replace every entry by the mean of the parts nearest to it, rounded down.

    Each task sends one row per entry with the sums of its limbs, however
    many vectors it has read.
    """
    parts, entries, width = books.entries.shape
    limbs = books.limbs
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((limbs.count * width, parts * entries), dtype=np.int64)
        count = np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                column = batch.column("vector").slice(low, BLOCK_ROWS)
                split = limbs.split(whole_numbers(column, parts, width, scale))
                entry = (shared.value.nearest(split)[0]
                         + entries * np.arange(parts)[:, None]).ravel()
                count += np.bincount(entry, minlength=len(count))
                for place, values in enumerate(x[:, :, i] for x in split for i in range(width)):
                    total[place] += np.bincount(entry, values.ravel(), len(count)).astype(np.int64)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({
            "entry": used, "n": count[used], "sums": list(total[:, used].T)})

    sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(limbs.count * width)]
    rows = (vectors.select("vector").mapInArrow(task, "entry long, n long, sums array<long>")
            .groupBy("entry").agg(F.sum("n"), F.array(*sums)).collect())
    moved = books.entries.reshape(parts * entries, width).copy()
    for entry, n, found in rows:
        for i in range(width):
            whole = sum(int(found[limb * width + i]) << limbs.bits * limb
                        for limb in range(limbs.count))
            moved[entry, i] = whole // n
    return Codebooks(moved.reshape(parts, entries, width), limbs)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks | None:
    """Fit on all usable vectors, starting from those with the smallest ids; None without any."""
    vector = F.col("vector")
    longest, largest = vectors.agg(
        F.max(F.size(vector)),
        F.max(F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector))))).first()
    if longest is None:
        return None
    width = max(1, -(-longest // parts))
    limbs = Limbs.for_table(width, int(scale * (largest or 0.0)) + 1)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    start = whole_numbers(first.column("vector").combine_chunks(), parts, width, scale)
    whole = [int(x) for x in start.ravel().tolist()]
    books = Codebooks(np.array(whole, dtype=limbs.kind).reshape(start.shape), limbs)
    for _ in range(rounds):
        books = move_entries(vectors, books, scale)
    return books


def assign_codes(vectors: DataFrame, books: Codebooks, scale: int = SCALE) -> DataFrame:
    """vec_id, label, code (two hex digits per part) and error, the squared distance to the code.

    An error above the largest long is null.
    """
    parts, _, width = books.entries.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(low, BLOCK_ROWS)
                code, distance = shared.value.nearest(books.limbs.split(
                    whole_numbers(batch.column("vector"), parts, width, scale)))
                text = np.ascontiguousarray(HEX[code.T]).view(f"S{2 * parts}").ravel()
                error = distance.sum(axis=0).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"),
                     pa.array(text, pa.binary()).cast(pa.string()),
                     pa.array([x if x <= LONG_MAX else None for x in error], pa.int64())],
                    names=["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(task, f"vec_id long, label {label}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all usable rows of a table with vec_id, embedding and label, and their codebooks."""
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so a part has 1 to 256 entries")
    rows = usable(vectors)
    books = fit_codebooks(rows, parts, entries, rounds, scale)
    if books is None:
        return rows.selectExpr("vec_id", "label", "'' code", "0L error"), None
    return assign_codes(rows, books, scale), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code and error, its label's total error, and the codebooks' checksum."""
    codes, books = compress_vectors(read(spark, root, "embeddings"))
    codes = written(codes, "codes")
    totals = codes.groupBy(F.col("label").alias("same_label")).agg(
        F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same_label")), "left").select(
        "vec_id", "code", "error", "label_error",
        F.lit(books.sha256() if books else "").alias("codebooks_sha256"))
