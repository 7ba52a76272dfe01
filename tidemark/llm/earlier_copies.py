"""Removing strings of bytes that an earlier document already has.

Every byte covered by a string of ``width`` bytes that also starts in a
document with a smaller id is removed; the first document keeps its copy.
Matches never cross documents, and strings are judged on the documents as
they came in.

The longest earlier match of a position follows from the suffix array: it is
the longer one of the common prefixes with the previous and the next suffix
that belong to a smaller document. Only matches of ``width`` bytes count, so
suffixes are ordered by that many bytes and then by document. The previous
smaller document then shares a position's first bytes if any document does,
and the next smaller one never does.

One suffix array for a corpus would not fit a machine. A sketch of anchors
first rules out nearly all strings that only one document has; the others are
dealt to partitions by anchor, so equal strings meet, and each partition
orders its own suffixes. Copies inside a block of documents are settled there
and only the first one travels on.

Null, empty and short texts have no such string and stay whole. Null ids
count as the largest. Rows with equal ids are one document to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.anchors import (DEALT, compared, count_anchors, covered, dealt_runs, identified,
                                  occurs_twice, runs_of, settled, span_batch, window_anchors)
from tidemark.llm.arrays import (BYTE_VALUES, Texts, blocks, range_hashes, spread, window_hashes,
                                 within)
from tidemark.llm.tables import read

WIDTH = 50
PIECE_BYTES = 16
SKETCH_CELLS = 28
PART_ANCHORS = 100_000
#: Suffixes are copied out to be ordered, ``WIDTH`` bytes for each one of text.
BLOCK_BYTES = 1 << 20


def strings_at(data: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """The strings of ``width`` bytes at the given places."""
    if not len(start):
        return np.zeros(0, f"S{width}")
    return np.lib.stride_tricks.sliding_window_view(data, width)[start].view(f"S{width}").ravel()


def earlier_match(data: np.ndarray, start: np.ndarray, width: int, document: np.ndarray
                  ) -> np.ndarray:
    """Which places start a string that a smaller document here also has.

    Strings with a hash of their own occur once and need no place in the
    suffix order.
    """
    out = np.zeros(len(start), dtype=bool)
    twice = np.flatnonzero(occurs_twice(
        range_hashes(BYTE_VALUES[data], start, start + width))) if len(start) else start
    out[twice] = has_earlier_match(strings_at(data, start[twice], width), document[twice])
    return out


def has_earlier_match(suffixes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Which suffixes also occur in a smaller document, by previous smaller values."""
    by_document = np.argsort(document, kind="stable")
    order = by_document[np.argsort(suffixes[by_document], kind="stable")]
    suffixes, document = suffixes[order], document[order]
    shares = np.zeros(len(order) + 1, dtype=bool)
    shares[1:-1] = suffixes[1:] == suffixes[:-1]
    # A position's previous smaller value stands before the first neighbour of its own document.
    own = np.arange(len(order))
    same = shares[:-1].copy()
    same[1:] &= document[1:] == document[:-1]
    own = np.maximum.accumulate(np.where(same, 0, own))
    out = np.zeros(len(order), dtype=bool)
    out[order] = shares[own]
    return out


def text_strings(column: pa.Array, width: int, piece: int
                 ) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """Texts of a block, and start, anchor and text of every string of ``width`` bytes."""
    texts = Texts.of(column)
    start = within(texts.bounds, width)
    anchor = window_anchors(window_hashes(BYTE_VALUES[texts.data], piece), width - piece + 1)
    text = np.repeat(np.arange(len(column)), np.maximum(np.diff(texts.bounds) - width + 1, 0))
    return texts, start, anchor[start], text


def earlier_spans(documents: DataFrame, width: int = WIDTH, piece: int = PIECE_BYTES,
                  cells: int = SKETCH_CELLS) -> DataFrame:
    """Spans of bytes to remove, one row per document with any: owner, tag and spans."""
    def anchors(column: pa.Array) -> np.ndarray:
        _, start, anchor, text = text_strings(column, width, piece)
        return anchor[runs_of(start, anchor, text)[0]]

    sketch = count_anchors(documents, anchors, cells)
    shared = documents.sparkSession.sparkContext.broadcast(sketch)
    parts = max(1, sketch.anchors // PART_ANCHORS)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=BLOCK_BYTES):
            texts, start, anchor, text = text_strings(block.column("text"), width, piece)
            low, length = runs_of(start, anchor, text)
            maybe = shared.value.repeated(anchor[low])
            kept = spread(low[maybe], length[maybe])
            start, anchor, text = start[kept], anchor[kept], text[kept]
            owner, tag = (block.column(name).to_numpy() for name in ("owner", "tag"))
            known = earlier_match(texts.data, start, width, owner[text])
            place = start - texts.bounds[text]
            if known.any():
                yield settled(
                    span_batch(owner[text[known]], tag[text[known]], place[known], width), parts)
            start, anchor, text, place = (x[~known] for x in (start, anchor, text, place))
            if len(start):
                low, length = runs_of(start, anchor, text)
                part = (anchor[low] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                low, length = low[order], length[order]
                size = length + width - 1
                yield dealt_runs(part[order], {
                    "owner": owner[text[low]], "tag": tag[text[low]], "start": place[low],
                    "length": length}, texts.data[spread(start[low], size)], size)

    def compare(owner: np.ndarray, tag: np.ndarray, start: np.ndarray, length: np.ndarray,
                data: np.ndarray) -> pa.RecordBatch:
        size = length + width - 1
        owners = np.repeat(owner, length)
        known = earlier_match(data, spread(np.cumsum(size) - size, length), width, owners)
        return span_batch(owners[known], np.repeat(tag, length)[known],
                          spread(start, length)[known], width)

    return compared(documents.select("owner", "tag", "text").mapInArrow(candidates, DEALT),
                    np.uint8, compare)


def without_earlier_copies(documents: DataFrame, width: int = WIDTH, piece: int = PIECE_BYTES,
                           cells: int = SKETCH_CELLS) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the kept bytes.

    A removed string can begin or end inside a character, so what is kept is
    binary.
    """
    rows = identified(documents)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = Texts.of(block.column("text"))
            removed = covered(block.column("spans"), texts.bounds)
            opens = removed.copy()
            opens[1:] &= ~removed[:-1]
            inner = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            opens[inner] = removed[inner]
            gone = texts.per_text(removed)
            edges = np.concatenate(([0], np.cumsum(np.diff(texts.bounds) - gone))).tolist()
            kept = texts.data[~removed].tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "n_bytes": np.diff(texts.bounds),
                "n_removed": gone, "n_spans": texts.per_text(opens),
                "kept": [kept[a:b] for a, b in zip(edges[:-1], edges[1:])]})

    return (rows.join(earlier_spans(rows, width, piece, cells), ["owner", "tag"], "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(task, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_earlier_copies(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes every document loses to earlier ones, and a digest of what it keeps."""
    return without_earlier_copies(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
