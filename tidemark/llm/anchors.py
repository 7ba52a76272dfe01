"""Finding windows that may repeat in a corpus, and bringing equal ones together.

Every window of a text has an anchor: the smallest hash of the short pieces
in it. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so there are many times fewer anchors than windows.

Anchors are counted in a count-min sketch: every partition counts its own,
the counts are merged by range of cells, and the estimate of an anchor is the
smaller of its two cells. It is never below the true count, so windows with
an estimate of one are unique. All others are candidates. They go to the
partition of their anchor, in runs of neighbouring windows, for an exact
comparison.

The sketch has 2 x 2**``cells`` cells, and two bits for each matter here
(one, or more). In a corpus too large for it the estimates rise and more
windows are compared; results do not change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import blocks, mix, sliding_min

SEGMENT = 1 << 16
FLUSH = 2_000_000
#: A row is known by its id (``owner``) and a hash of its text (``tag``).
RUN_COLUMNS = {"owner": np.int64, "tag": np.int32, "start": np.int32, "length": np.int32}


def window_anchors(pieces: np.ndarray, width: int) -> np.ndarray:
    """The anchor of every window, a window being ``width`` neighbouring piece hashes."""
    return sliding_min(pieces, width)


def anchor_places(pieces: np.ndarray, anchors: np.ndarray, wanted: np.ndarray, width: int
                  ) -> np.ndarray:
    """Which pieces are the anchor of a wanted window they lie in."""
    padded = np.zeros(len(anchors) + 2 * (width - 1), dtype=np.uint64)
    padded[width - 1:width - 1 + len(anchors)] = np.where(wanted, anchors, np.uint64(0))
    return pieces == ~sliding_min(~padded, width) if len(anchors) else np.zeros(len(pieces), bool)


def cell_rows(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The two sketch cells of every anchor, numbered through."""
    mask = np.uint64((1 << cells) - 1)
    mixed = mix(anchors)
    return [mixed & mask, ((mixed >> np.uint64(32)) & mask) + np.uint64(1 << cells)]


def binary_pieces(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value per pair of neighbouring edges."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


class Sketch:
    """For every cell, whether it counted more than one anchor."""

    def __init__(self, several: np.ndarray, anchors: int):
        self.several, self.anchors = several, anchors

    def repeated(self, anchors: np.ndarray) -> np.ndarray:
        """Anchors whose estimated count is above one."""
        out = np.ones(len(anchors), dtype=bool)
        for cell in cell_rows(anchors, int(np.log2(len(self.several) * 4))):
            out &= (self.several[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def count_anchors(texts: DataFrame, find: Callable[[pa.Array], np.ndarray], cells: int) -> Sketch:
    """Count the anchors that ``find`` gives for every block of texts."""
    def local(anchors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if not anchors:
            return
        for row in cell_rows(np.concatenate(anchors), cells):
            row.sort()
            new = np.concatenate(([True], row[1:] != row[:-1]))
            cell, count = row[new], np.diff(np.append(np.flatnonzero(new), len(row)))
            segment = cell >> np.uint64(16)
            edges = np.concatenate(([0], np.flatnonzero(segment[1:] != segment[:-1]) + 1, [len(cell)]))
            yield pa.RecordBatch.from_pydict({
                "segment": segment[edges[:-1]].astype(np.int64),
                "cells": binary_pieces(cell.astype(np.uint16), edges),
                "counts": binary_pieces(np.minimum(count, 2).astype(np.uint8), edges)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for block in blocks(batches):
            found = find(block.column("text"))
            if len(found):
                waiting.append(found)
            if sum(map(len, waiting)) > FLUSH:
                yield from local(waiting)
                waiting = []
        yield from local(waiting)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[int, np.ndarray] = {}
        seen: dict[int, int] = {}
        for batch in batches:
            for segment, cell, counts in zip(*(column.to_pylist() for column in batch.columns)):
                cell = np.frombuffer(cell, np.uint16)
                total = state.setdefault(segment, np.zeros(SEGMENT, np.uint8))
                total[cell] = np.minimum(total[cell] + np.frombuffer(counts, np.uint8), 2)
                seen[segment] = seen.get(segment, 0) + len(cell)
        for segment, total in state.items():
            bits = np.packbits(total > 1, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict(
                {"segment": [segment], "several": [bits], "anchors": [seen[segment]]})

    merged = (texts.select("text").mapInArrow(count, "segment long, cells binary, counts binary")
              .repartition("segment")
              .mapInArrow(merge, "segment long, several binary, anchors long")).collect()
    several = np.zeros(((2 << cells) // SEGMENT, SEGMENT // 8), dtype=np.uint8)
    for row in merged:
        several[row["segment"]] = np.frombuffer(row["several"], np.uint8)
    return Sketch(several.ravel(), sum(row["anchors"] for row in merged) // 2)


def occurs_twice(hashes: np.ndarray) -> np.ndarray:
    """Which values are not the only one of their kind."""
    order = np.argsort(hashes)
    twin = np.zeros(len(hashes) + 1, dtype=bool)
    twin[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), dtype=bool)
    out[order] = twin[1:] | twin[:-1]
    return out


def runs_of(place: np.ndarray, anchor: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of runs of neighbouring places with the same anchor and text."""
    if not len(place):
        return place, place
    new = np.ones(len(place), dtype=bool)
    new[1:] = (np.diff(place) != 1) | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, len(place)))


def dealt_runs(part: np.ndarray, columns: dict[str, np.ndarray], payload: np.ndarray,
               size: np.ndarray) -> pa.RecordBatch:
    """Pack runs, already ordered by partition, into one row per partition."""
    edges = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]))
    ends = np.concatenate(([0], np.cumsum(size)))
    return pa.RecordBatch.from_pydict({
        "part": part[edges[:-1]].astype(np.int64),
        **{name: binary_pieces(columns[name].astype(kind), edges)
           for name, kind in RUN_COLUMNS.items()},
        "payload": binary_pieces(payload, ends[edges])})


DEALT = "part long, " + ", ".join(f"{name} binary" for name in (*RUN_COLUMNS, "payload"))
SPANS = "owner long, tag int, start int, stop int"


def identified(documents: DataFrame) -> DataFrame:
    """doc_id, text, and owner and tag, which tell rows apart even if they share an id.

    Null ids count as the largest.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return documents.select(doc_id.alias("doc_id"), text.alias("text"), F.hash(text).alias("tag"),
                            F.coalesce(doc_id, F.lit((1 << 63) - 1)).alias("owner"))


def span_batch(owner: np.ndarray, tag: np.ndarray, start: np.ndarray, width: int) -> pa.RecordBatch:
    """Spans covered by windows at the given starts; neighbours in one row become one span."""
    order = np.lexsort((start, tag, owner))
    owner, tag, start = owner[order], tag[order], start[order].astype(np.int32)
    new = np.ones(len(start), dtype=bool)
    new[1:] = ((owner[1:] != owner[:-1]) | (tag[1:] != tag[:-1])
               | (start[1:] > start[:-1] + width))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)[:int(new.sum())]
    return pa.RecordBatch.from_pydict({"owner": owner[new], "tag": tag[new], "start": start[new],
                                       "stop": start[last] + np.int32(width)})


def settled(spans: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """Spans that need no more comparison, as runs of the partitions below zero."""
    owner, tag, start, stop = (column.to_numpy() for column in spans.columns)
    part = -1 - np.mod(tag.astype(np.int64), parts)
    order = np.argsort(part, kind="stable")
    columns = {"owner": owner, "tag": tag, "start": start, "length": stop - start}
    return dealt_runs(part[order], {name: x[order] for name, x in columns.items()},
                      np.zeros(0, np.uint8), np.zeros(len(part), dtype=np.int64))


def compared(runs: DataFrame, payload: type,
             compare: Callable[..., pa.RecordBatch]) -> DataFrame:
    """Spans to remove, one row per document with any: owner, tag and its spans.

    A span is one number, its start times 2**32 plus its stop.

    ``compare`` gets the runs of one partition as arrays (owner, tag, start,
    length and payload) and returns spans.
    """
    def task(table: pa.Table) -> pa.Table:
        owner, tag, start, length, data = (
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
            for name, kind in (*RUN_COLUMNS.items(), ("payload", payload)))
        if table.column("part")[0].as_py() < 0:
            return pa.table({"owner": owner, "tag": tag, "start": start, "stop": start + length})
        return pa.Table.from_batches([compare(owner, tag, start, length.astype(np.int64), data)])

    return (runs.groupBy("part").applyInArrow(task, SPANS).groupBy("owner", "tag")
            .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop"))
                 .alias("spans")))


def covered(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """Which items of a block lie in a span; ``first`` has every text's first item."""
    count = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(spans)), count)
    flat = spans.flatten().to_numpy()
    steps = np.zeros(int(first[-1]) + 1, dtype=np.int64)
    np.add.at(steps, first[text] + (flat >> 32), 1)
    np.add.at(steps, first[text] + (flat & 0xFFFFFFFF), -1)
    return np.cumsum(steps[:-1]) > 0

