"""Packing documents into training sequences with a grouping genetic algorithm.

Every document becomes its token ids and an end token. Longer documents than
a sequence are cut into full pieces and a rest; all pieces are then packed
into as few sequences as possible.

Pieces are dealt by hash into cells of about ``cell_pieces``, which are packed
independently, so a cell wastes at most about one sequence. Several islands
evolve packings of the same cell. A child keeps one parent's sequences,
takes over whole well-filled sequences from another, drops its own sequences
that hold the same pieces, and puts the displaced pieces back where they fit
best. After each round every island receives its neighbour's best packing.

A null or empty text is its end token alone. Rows with equal or null ids are
packed as separate documents. An empty table gives no sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import blocks
from tidemark.llm.tables import read, written
from tidemark.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
ISLANDS = 3
PACKINGS = 4
ROUNDS = 2
GENERATIONS = 6


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and ids if asked for.

    ``tokenizer`` is the text of a tokenizer file. start is the number of the
    document's tokens before the piece.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_token], "<u4").tobytes()
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(shared.value)
        for block in blocks(batches):
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode(block.column("text").to_pylist())):
                ids += end
                for piece, low in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[low:low + 4 * capacity]
                    rows.append(row)
                    pieces.append((piece, low // 4, len(part) // 4, zlib.crc32(part),
                                   *([np.frombuffer(part, "<i4")] if with_ids else [])))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*pieces), types)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(rows)), *columns],
                names=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return (documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
            .mapInArrow(task, schema + ", ids array<int>" * with_ids))


class OpenSequences:
    """Sequences by the room left in them, to find the fullest one that a piece fits."""

    def __init__(self, room: np.ndarray):
        self.room = room.tolist()
        self.with_room: dict[int, list[int]] = {}
        self.sizes = 0  # bit r is set while a sequence has room r
        for number, left in enumerate(self.room):
            self._open(number, left)

    def _open(self, number: int, left: int) -> None:
        if left > 0:
            self.with_room.setdefault(left, []).append(number)
            self.sizes |= 1 << left

    def place(self, length: int, capacity: int) -> int:
        """Put a piece into the best-fitting sequence, or a new one; returns its number."""
        fitting = self.sizes >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            number = self.with_room[left].pop()
            if not self.with_room[left]:
                self.sizes ^= 1 << left
        else:
            left, number = capacity, len(self.room)
            self.room.append(capacity)
        self.room[number] = left - length
        self._open(number, left - length)
        return number


def best_fit(lengths: np.ndarray, packing: np.ndarray, pieces: np.ndarray, capacity: int
             ) -> np.ndarray:
    """Place the given pieces, longest first, beside those that the packing holds already."""
    held = packing >= 0
    used, number = np.unique(packing[held], return_inverse=True)
    out = np.full(len(lengths), -1)
    out[held] = number
    opened = OpenSequences(capacity - np.bincount(number, lengths[held], len(used)).astype(int))
    for piece in pieces[np.argsort(-lengths[pieces], kind="stable")].tolist():
        out[piece] = opened.place(int(lengths[piece]), capacity)
    return out


def fitness(lengths: np.ndarray, packing: np.ndarray) -> float:
    """Fewer sequences are better; among equals, full sequences beside empty ones."""
    fill = np.bincount(packing, lengths)
    return float((fill ** 2).mean()) if len(fill) else 0.0


def cross(lengths: np.ndarray, mine: np.ndarray, other: np.ndarray, capacity: int,
          random: np.random.Generator) -> np.ndarray:
    """My packing with a share of the other's best-filled sequences taken over whole."""
    fill = np.bincount(other, lengths)
    well = np.argsort(-fill, kind="stable")[:max(1, len(fill) * 3 // 4)]
    chosen = np.zeros(len(fill), dtype=bool)
    chosen[well[random.random(len(well)) < 0.4]] = True
    injected = chosen[other]
    broken = np.zeros(int(mine.max(initial=-1)) + 1, dtype=bool)
    broken[mine[injected]] = True
    child = np.where(broken[mine], -1, mine)
    child[injected] = len(broken) + other[injected]
    return best_fit(lengths, child, np.flatnonzero(child < 0), capacity)


def evolve(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, generations: int,
           size: int, seed: int) -> list[np.ndarray]:
    """Let an island's packings compete; returns the best ones, best first."""
    random = np.random.default_rng(seed)
    while len(packings) < size:
        # Best fit from a random start: some pieces are placed before the long ones.
        early = np.flatnonzero(random.random(len(lengths)) < 0.1 * len(packings))
        start = best_fit(lengths, np.full(len(lengths), -1), early, capacity)
        packings.append(best_fit(lengths, start, np.flatnonzero(start < 0), capacity))
    fewest = -(-int(lengths.sum()) // capacity)
    ranked = sorted(packings, key=lambda x: -fitness(lengths, x))[:size]
    for _ in range(generations):
        if int(ranked[0].max(initial=-1)) + 1 <= fewest:
            break
        mine, other = (ranked[i] for i in random.choice(len(ranked), 2, replace=False))
        ranked.append(cross(lengths, mine, other, capacity, random))
        ranked = sorted(ranked, key=lambda x: -fitness(lengths, x))[:size]
    return ranked


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, cell_pieces: int = 8000,
                islands: int = ISLANDS, rounds: int = ROUNDS, generations: int = GENERATIONS,
                size: int = PACKINGS) -> DataFrame:
    """The pieces with sequence_id and offset, their place in it."""
    columns = pieces.columns
    n_cells = max(1, -(-pieces.count() // cell_pieces))
    cells = written(
        pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_cells))
                       .alias("cell"))
        .agg(F.sort_array(F.collect_list(F.struct("length", *(x for x in columns if x != "length"))))
             .alias("pieces")), "cells")
    state = cells.select("cell", F.expr(f"explode(sequence(0, {islands - 1}))").alias("island"),
                         F.col("pieces.length").alias("lengths"),
                         F.expr("cast(array() as array<array<int>>)").alias("packings"))

    def compete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ranked = evolve(np.array(row["lengths"], dtype=np.int64),
                                [np.array(x, dtype=np.int64) for x in row["packings"]],
                                capacity, generations, size, row["cell"] * 1000 + row["island"])
                yield pa.RecordBatch.from_pylist([row | {"packings": ranked}], schema=batch.schema)

    for turn in range(rounds):
        if turn:
            arriving = state.select("cell", ((F.col("island") + 1) % islands).alias("island"),
                                    F.col("packings")[0].alias("arriving"))
            state = state.join(arriving, ["cell", "island"]).select(
                "cell", "island", "lengths", F.array_append("packings", F.col("arriving"))
                .alias("packings"))
        spread = state.repartition(n_cells * islands, "cell", "island") if n_cells > 1 else state
        state = written(spread.mapInArrow(compete, state.schema), "packings")

    best = F.col("packings")[0]
    chosen = state.groupBy("cell").agg(
        F.min_by(best, F.struct(F.array_max(best), "island")).alias("packing"))
    placed = (cells.join(chosen, "cell")
              .select("cell", F.explode(F.arrays_zip("pieces", "packing")).alias("x"))
              .select("x.pieces.*", (F.col("cell") * (1 << 32) + F.col("x.packing"))
                      .alias("sequence_id")))
    before = "coalesce(sum(length) over (partition by sequence_id order by doc_id, piece, ids_crc32 " \
             "rows between unbounded preceding and 1 preceding), 0)"
    return placed.select(*columns, "sequence_id", F.expr(before).alias("offset"))


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text, read here so that executors need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(documents: DataFrame, tokenizer: str | None = None,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their token ids and places in the packed sequences.

    A sequence is the ids of its pieces, one after the other by offset. The
    ids are written once and stay out of the packing, which needs only lengths.
    """
    pieces = token_pieces(documents, tokenizer or tokenizer_definition(), capacity, with_ids=True)
    pieces = written(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    placed = pack_pieces(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("number", "ids"), "number").drop("number")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document is in sequences of at most 4096 tokens, with checksums for its ids."""
    return pack_documents(read(spark, root, "documents")).drop("ids")
