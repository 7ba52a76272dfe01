"""Removing passages of words that occur more than once in the corpus.

A window is a fixed number of consecutive words of one document. Every word
in a window whose word sequence also starts anywhere else, in the same
document or another, is removed; all copies go. Windows are judged on the
documents as they came in.

A count-min sketch rules out nearly all windows that occur once. Windows it
estimates repeated are grouped exactly, by 64-bit hashes of their words:
first within a block of documents, so that only one of many local copies
travels on, then with all others that share their anchor.

Null and short texts have no window and stay as they are. Rows that repeat an
id are documents of their own. Words are kept unchanged, joined by one blank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.anchors import (DEALT, anchor_places, compared, count_anchors, covered,
                                  dealt_runs, identified, runs_of, settled, span_batch, window_anchors)
from tidemark.llm.arrays import Texts, Words, blocks, spread, window_hashes, within
from tidemark.llm.tables import read

WINDOW_WORDS = 35
PIECE_WORDS = 8
SKETCH_CELLS = 26
PART_ANCHORS = 200_000


def word_windows(column: pa.Array, width: int, piece: int
                 ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, piece hashes, and start and anchor of every window of a block."""
    words = Words.of(Texts.of(column))
    hashes = words.hashes()
    pieces = window_hashes(hashes, piece)
    start = within(words.first, width)
    return words, hashes, pieces, start, window_anchors(pieces, width - piece + 1)


def repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which are the first of their kind."""
    _, first, inverse, count = np.unique(hashes, return_index=True, return_inverse=True,
                                         return_counts=True)
    leading = np.zeros(len(hashes), dtype=bool)
    leading[first] = True
    return count[inverse] > 1, leading


def repeated_spans(documents: DataFrame, width: int = WINDOW_WORDS, piece: int = PIECE_WORDS,
                   cells: int = SKETCH_CELLS) -> DataFrame:
    """Spans of words to remove: one row per document with any: owner, tag and spans."""
    def anchors(column: pa.Array) -> np.ndarray:
        _, _, pieces, start, anchor = word_windows(column, width, piece)
        wanted = np.zeros(len(anchor), dtype=bool)
        wanted[start] = True
        return pieces[anchor_places(pieces, anchor, wanted, width - piece + 1)]

    sketch = count_anchors(documents, anchors, cells)
    shared = documents.sparkSession.sparkContext.broadcast(sketch)
    parts = max(1, sketch.anchors // PART_ANCHORS)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, hashes, _, start, anchor = word_windows(block.column("text"), width, piece)
            anchor = anchor[start]
            maybe = shared.value.repeated(anchor)
            start, anchor = start[maybe], anchor[maybe]
            text, key = words.text_of()[start], window_hashes(hashes, width)[start]
            known, leading = repeated(key)
            owner, tag = (block.column(name).to_numpy() for name in ("owner", "tag"))
            place = start - words.first[text]
            if known.any():
                yield settled(
                    span_batch(owner[text[known]], tag[text[known]], place[known], width), parts)
            start, anchor, text, key, place = (
                x[leading] for x in (start, anchor, text, key, place))
            if len(start):
                low, length = runs_of(start, anchor, text)
                part = (anchor[low] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                low, length = low[order], length[order]
                yield dealt_runs(part[order], {
                    "owner": owner[text[low]], "tag": tag[text[low]], "start": place[low],
                    "length": length}, key[spread(low, length)], length)

    def compare(owner: np.ndarray, tag: np.ndarray, start: np.ndarray, length: np.ndarray,
                key: np.ndarray) -> pa.RecordBatch:
        known, _ = repeated(key)
        return span_batch(np.repeat(owner, length)[known], np.repeat(tag, length)[known],
                          spread(start, length)[known], width)

    return compared(documents.select("owner", "tag", "text").mapInArrow(candidates, DEALT),
                    np.uint64, compare)


def without_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS,
                              piece: int = PIECE_WORDS, cells: int = SKETCH_CELLS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the kept text."""
    rows = identified(documents)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(Texts.of(block.column("text")))
            removed = covered(block.column("spans"), words.first)
            size = np.where(removed, 0, words.end - words.start + 1)
            ends = np.cumsum(size)
            kept = np.append(words.data, np.uint8(32))[spread(words.start, size)]
            kept[ends[~removed] - 1] = 32
            edges = np.concatenate(([0], ends))[words.first].tolist()
            texts = kept.tobytes()
            gone = np.concatenate(([0], np.cumsum(removed)))[words.first]
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "n_words": np.diff(words.first),
                "n_removed": np.diff(gone),
                "kept": [texts[a:b - 1].decode() if b > a else "" for a, b in
                         zip(edges[:-1], edges[1:])]})

    return (rows.join(repeated_spans(rows, width, piece, cells), ["owner", "tag"], "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(task, "doc_id long, n_words long, n_removed long, kept string"))


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words every document loses, and a digest of what it keeps."""
    return without_repeated_passages(read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
