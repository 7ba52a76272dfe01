"""Benchmark decontamination: test items that appear inside documents.

Items and documents are compared as sets of five-word shingles. An item is
in a document if the document contains at least 80% of the item's shingles.

Items are partitioned by size. An item keeps the shingles with the smallest
hashes as its signature: one more than an item of its size class may miss.
A document that contains the item then always has one of them, so the search
loses no match however long the document is. Documents with a signature hit
send the shingles they share with any item to an exact count.

Which shingles occur in items is tested against bit maps of a fixed size.
With a very large benchmark they fill up and let more shingles through to
the exact count; results do not change.

Words are runs of letters and digits in lower case, so punctuation of any
script does not hide a match. In scripts that put no blanks between words,
such as Chinese and Thai, every character is a word. An item of fewer than
five words is one shingle of its own length: a document contains it if the
same words stand there in a row. Items without a word are never found; null
and empty documents contain nothing. Rows with equal ids are matched one by one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Texts, blocks, mix, range_hashes, window_hashes, within
from tidemark.llm.tables import read, written

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MAP_BITS = 26
BITS_PER_ROW = 1 << 15
#: Thai to Burmese, Khmer, Kana, and Chinese characters: first and last code points.
WITHOUT_BLANKS = [(0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF),
                  (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
SEPARATOR, LETTER, WORD = 0, 1, 2


@cache
def character_kinds() -> np.ndarray:
    """For every code point: a separator, part of a word, or a word of its own."""
    kinds = np.fromiter((unicodedata.category(chr(x))[0] in "LMN" for x in range(0x110000)), np.uint8, 0x110000)
    for first, last in WITHOUT_BLANKS:
        kinds[first:last + 1] *= WORD
    return kinds


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts, and each text's first word."""
    column = pc.fill_null(pc.utf8_lower(column.cast(pa.large_string())), "")
    points = np.frombuffer(Texts.of(column).data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bounds = np.append(0, np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False)))
    kinds = character_kinds()[points]
    joined = np.zeros(len(points) + 1, dtype=bool)  # with the character before
    joined[1:-1] = (kinds[1:] == LETTER) & (kinds[:-1] == LETTER)
    joined[bounds] = False
    start = np.flatnonzero((kinds != SEPARATOR) & ~joined[:-1])
    end = np.flatnonzero((kinds != SEPARATOR) & ~joined[1:]) + 1
    return range_hashes(mix(points + np.uint64(1)), start, end), np.searchsorted(start, bounds)


def shingles_of(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``width`` words inside a text: the text's index and the run's hash."""
    start = within(first, width)
    return np.searchsorted(first, start, side="right") - 1, window_hashes(words, width)[start]


def distinct_shingles(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text and shingle, sorted."""
    text, shingle = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def whole_item_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, shingle and shingle width; a text shorter than a shingle is one shingle."""
    words, first = text_words(column)
    width = np.minimum(np.diff(first), SHINGLE_WORDS)
    parts = []
    for size in range(1, SHINGLE_WORDS + 1):
        text, shingle = shingles_of(words, first, size)
        own = width[text] == size
        parts.append((text[own], shingle[own]))
    text, shingle = distinct_shingles(parts)
    return text, shingle, width[text]


def item_shingles(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per item and shingle: item_id, shingle, width, n_shingles, in_signature."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, shingle, width = whole_item_shingles(block.column("text"))
            size = np.bincount(text, minlength=block.num_rows)
            rank = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
            largest = 2 ** np.ceil(np.log2(size[text] + 1)) - 1  # of the item's size class
            may_miss = np.floor(largest * (1 - containment) + 1e-9)
            yield pa.RecordBatch.from_pydict({
                "item_id": block.column("item_id").take(pa.array(text)),
                "shingle": shingle.view(np.int64), "width": width, "n_shingles": size[text],
                "in_signature": rank <= may_miss})

    return (items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text")
            .mapInArrow(task, "item_id long, shingle long, width long, n_shingles long, in_signature boolean"))


def bit_map(hashes: DataFrame, column: str, bits: int = MAP_BITS) -> np.ndarray:
    """2**bits bits, set where a hash of the column falls; at most 2**bits / 8 bytes arrive here."""
    place = F.pmod(F.col(column), F.lit(1 << bits)) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(place).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros((max(1, (1 << bits) // BITS_PER_ROW), BITS_PER_ROW // 8), dtype=np.uint8)
    for row in rows:
        out[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(len(bits) * 8 - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(doc_id, text)


def contained_items(documents: DataFrame, items: DataFrame,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of document and contained item: doc_id, row_key, item_id, n_shared, n_shingles."""
    shingles = written(item_shingles(items, containment), "item-shingles")
    short = [row["width"] for row in shingles.where(F.col("width") < SHINGLE_WORDS).select("width").distinct().collect()]
    context = documents.sparkSession.sparkContext
    maps = context.broadcast((bit_map(shingles.where("in_signature"), "shingle"),
                              bit_map(shingles, "shingle")))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, known = maps.value
        for block in blocks(batches):
            words, first = text_words(block.column("text"))
            parts = [shingles_of(words, first, SHINGLE_WORDS)]
            for width in short:
                text, shingle = shingles_of(words, first, width)
                hit = is_set(signatures, shingle)
                parts.append((text[hit], shingle[hit]))
            text, shingle = distinct_shingles(parts)
            found = np.zeros(block.num_rows, dtype=bool)
            found[text[is_set(signatures, shingle)]] = True
            hit = found[text]
            hit[hit] = is_set(known, shingle[hit])
            rows = pa.array(text[hit])
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id").take(rows),
                "row_key": block.column("row_key").take(rows),
                "shingle": shingle[hit].view(np.int64)})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
                            F.col("text").cast("string").alias("text"))
    hits = rows.mapInArrow(task, "doc_id long, row_key long, shingle long").distinct()
    return (hits.join(shingles, "shingle").groupBy("doc_id", "row_key", "item_id")
            .agg(F.count("*").alias("n_shared"), F.first("n_shingles").alias("n_shingles"),
                 F.max("in_signature").alias("searched"))
            .where(F.col("searched") & (F.col("n_shared") >= containment * F.col("n_shingles")))
            .drop("searched"))


def without_contaminated(documents: DataFrame, items: DataFrame,
                         containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no item, with the same columns."""
    found = contained_items(documents, items, containment).select("row_key").distinct()
    row = documents.select(F.struct("*").alias("row"),
                           row_key(F.col("doc_id"), F.col("text")).alias("row_key"))
    return row.join(found, "row_key", "left_anti").select(
        *(F.col(f"row.`{name}`") for name in documents.columns))


def document_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that the document has."""
    pairs = contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return pairs.select("doc_id", "item_id", "n_shared", "n_shingles",
                        (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
