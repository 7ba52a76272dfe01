"""Counting the tokens of texts without encoding every word again.

Texts are cut into pre-tokens, which the tokenizer encodes one by one, and
their token counts are looked up in two tiers. The first is a hash table with
a fixed number of slots, broadcast once, that holds the most frequent
pre-tokens. What it misses goes to the second tier: the cache of the worker
process, which encodes each new pre-token once and keeps its count for later
tasks. Both tiers are local to the task, so pre-tokens are never shuffled.

The first tier is filled from about ``SAMPLE_TEXTS`` texts chosen by hash. That
choice affects only the speed: every pre-token that is not in the table is
encoded, so all counts are those of the tokenizer for the whole text. Special
tokens written out in a text count as one token, as they do by the library's
default.

A null or empty text has no bytes and no tokens. Rows are counted one by one,
whatever their ids. An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.arrays import Texts, blocks
from tidemark.llm.pretokens import Parts, pretoken_starts
from tidemark.llm.packing import tokenizer_definition
from tidemark.llm.tables import read

TOKEN_LIMIT = 1024
SAMPLE_TEXTS = 10_000
SLOT_BITS = 16


class FrequentCounts:
    """Token counts of frequent pre-tokens, one per slot; a slot is the first bits of the hash."""

    def __init__(self, hashes: np.ndarray, tokens: np.ndarray, seen: np.ndarray):
        order = np.argsort(seen, kind="stable")
        self.hashes = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.tokens = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        slot = self.slots(hashes[order])  # of several in a slot the most frequent is written last
        self.hashes[slot], self.tokens[slot] = hashes[order], tokens[order]

    @staticmethod
    def slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of tokens of every pre-token, or 0 if it is not in the table."""
        slot = self.slots(hashes)
        return np.where(self.hashes[slot] == hashes, self.tokens[slot], 0)


class PretokenCounter(dict):
    """A worker's second tier: token counts by hash, for up to ``memory`` pre-tokens."""

    def __init__(self, definition: str, memory: int = 1_000_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = memory

    def parts(self, texts: Texts) -> Parts:
        return Parts(texts, pretoken_starts(texts, self.special))

    def count(self, parts: Parts, chosen: np.ndarray) -> np.ndarray:
        """The number of tokens of the chosen parts; only parts never met before are encoded."""
        hashes, first, number = np.unique(parts.hashes[chosen], return_index=True,
                                          return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self]
        if len(self) + len(new) > self.memory:
            self.clear()
            new = range(len(keys))
        texts = [parts[part].decode() for part in chosen[first[new]]]
        for low in range(0, len(texts), 1000):
            found = self.tokenizer.encode_batch_fast(texts[low:low + 1000], add_special_tokens=False)
            self.update(zip((keys[i] for i in new[low:low + 1000]), map(len, found)))
        return np.array([self[key] for key in keys], dtype=np.int64)[number]


@lru_cache(maxsize=1)
def pretoken_counter(definition: str) -> PretokenCounter:
    """The process's counter, which keeps its pre-tokens from task to task."""
    return PretokenCounter(definition)


def frequent_counts(documents: DataFrame, tokenizer: str, texts: int = SAMPLE_TEXTS) -> FrequentCounts:
    """Token counts of the pre-tokens found most often in about ``texts`` texts."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = pretoken_counter(shared.value)
        for block in blocks(batches):
            parts = counter.parts(Texts.of(block.column("text")))
            _, first, seen = np.unique(parts.hashes, return_index=True, return_counts=True)
            first, seen = first[seen > 1], seen[seen > 1]
            yield pa.RecordBatch.from_pydict({"part": parts.hashes[first].view(np.int64),
                                              "tokens": counter.count(parts, first), "seen": seen})

    every = max(1, documents.count() // texts)
    found = (documents.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(every)) == 0)
             .select("text").mapInArrow(task, "part long, tokens long, seen long").toPandas()
             .groupby("part").agg({"tokens": "first", "seen": "sum"}))
    return FrequentCounts(found.index.to_numpy(np.int64).view(np.uint64),
                          found["tokens"].to_numpy(), found["seen"].to_numpy())


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens, and over_limit: whether there are more than ``limit`` tokens.

    ``tokenizer`` is the text of a tokenizer file whose model is a byte-level
    BPE with the usual split into pre-tokens and no prefix blank.
    """
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    shared = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, frequent_counts(rows, tokenizer)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        counter = pretoken_counter(definition)
        for block in blocks(batches):
            texts = Texts.of(block.column("text"))
            parts = counter.parts(texts)
            tokens = frequent.find(parts.hashes).astype(np.int64)
            missed = np.flatnonzero(tokens == 0)
            tokens[missed] = counter.count(parts, missed)
            sums = np.append(0, np.cumsum(tokens))
            total = sums[parts.first[1:]] - sums[parts.first[:-1]]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(texts.bounds)), pa.array(total),
                 pa.array(total > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(task, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every document has, and whether it is longer than 1,024."""
    return count_tokens(read(spark, root, "documents"), tokenizer_definition(name="byte_bpe_50k.json"))
