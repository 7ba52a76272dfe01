"""Scoring texts by a probabilistic suffix tree over words.

The model predicts each word from the longest retained context, the one to
three words before it. Every word sequence that training documents hold at
least ``least`` times is a candidate, however large the corpus. A context is
retained if its next words diverge from those of the context one word shorter
by more than chance would give. What a context has not seen often enough is
left to the shorter one, down to the frequencies of single words, which keep
some probability for unknown words. The probabilities of all next words
always add up to one.

The tree is a table with one value per word sequence. A sequence's value is
what its last word gains over the shorter context, plus the share that it
leaves to shorter contexts when it stands before another word. The score of a
text is the sum over its sequences, so scoring is a join. Only sequences that
make up at least ``min_share`` of the training words are also kept in memory;
no more than 1 / ``min_share`` of each length can. Bit maps of bounded size
rule out most sequences without a value; when full they let more rows through
to the join, with the same scores.

A text is its lower-cased words and one end mark, which also stands before
the first word. Null and empty texts are the end mark alone. Every row is
scored by itself, whatever its id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Texts, Words, blocks, mix, spread
from tidemark.llm.contamination import bit_map, is_set
from tidemark.llm.tables import fold, read, written

LEAST = 5
MIN_SHARE = 1e-6
LONGEST_CONTEXT = 3
DISCOUNT = 0.75
END = np.uint64(0x656E64)
FLUSH = 4_000_000
SMALLEST_MAP, LARGEST_MAP = 15, 28
TINY = 1e-12


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every text's words, an end mark after each text, and the texts' first tokens."""
    words = Words.of(Texts.of(column), lower=True)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, dtype=np.uint64)
    tokens[spread(first[:-1], np.diff(words.first))] = words.hashes()
    return tokens, first


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value stands, in the order of values, and how often it occurs."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    start = np.flatnonzero(new)
    return order[start], np.diff(np.append(start, len(values)))


def sequence_key(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The key of a sequence from those of its first and of its last words, all but one."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter)


def sequence_keys(tokens: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every length from one: the key of the sequence that ends at each token, and if there is one.

    ``tokens`` starts with an end mark. A sequence may start or stop at an
    end mark, but not reach over one into another text.
    """
    key, there = tokens, np.ones(len(tokens), dtype=bool)
    yield key, there
    for length in range(2, longest + 1):
        there = np.append(False, there[:-1]) & there
        if length > 2:
            there[1:] &= tokens[:-1] != END
        key = sequence_key(np.append(END, key[:-1]), key)
        yield key, there


def count_words(documents: DataFrame) -> DataFrame:
    """key (a word's hash) and n, its count in training documents, for the words of all documents."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            if waiting:
                tokens, trained = (np.concatenate(x) for x in zip(*waiting))
                for trains in (False, True):
                    side = tokens[trained == trains]
                    at, count = distinct(side)
                    yield pa.RecordBatch.from_pydict({"key": side[at].view(np.int64), "n": count * trains})
                waiting.clear()

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for block in blocks(batches):
            tokens, first = token_hashes(block.column("text"))
            trains = ~block.column("held_out").to_numpy(zero_copy_only=False)
            waiting.append((tokens, np.repeat(trains, np.diff(first))))
            if sum(len(x) for x, _ in waiting) > FLUSH:
                yield from flush()
        yield from flush()

    return (documents.select("held_out", "text").mapInArrow(task, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def map_of(keys: DataFrame) -> np.ndarray:
    """A bit map of the column ``key``, with some 16 bits for each up to 32 MB in all."""
    bits = int(np.ceil(np.log2(16 * keys.count() + 1)))
    return bit_map(keys, "key", min(max(bits, SMALLEST_MAP), LARGEST_MAP))


def count_sequences(documents: DataFrame, known: DataFrame, length: int, least: int = LEAST) -> DataFrame:
    """The sequences of ``length`` words that occur ``least`` times: key, context, shorter, n.

    ``known`` has the sequences one word shorter that do. Both the first and
    the last words of a frequent sequence are among them, so others are not sent.
    """
    shared = documents.sparkSession.sparkContext.broadcast(map_of(known))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            if waiting:
                context, shorter = (np.concatenate(x) for x in zip(*waiting))
                at, count = distinct(sequence_key(context, shorter))
                yield pa.RecordBatch.from_pydict({"context": context[at].view(np.int64),
                                                  "shorter": shorter[at].view(np.int64), "n": count})
                waiting.clear()

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for block in blocks(batches):
            tokens = np.append(END, token_hashes(block.column("text"))[0])
            *_, (key, _), (_, there) = sequence_keys(tokens, length)
            frequent = is_set(shared.value, key)
            at = np.flatnonzero(there[1:] & frequent[1:] & frequent[:-1]) + 1
            waiting.append((key[at - 1], key[at]))
            if sum(len(x) for x, _ in waiting) > FLUSH:
                yield from flush()
        yield from flush()

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, shorter = (batch.column(name).to_numpy().view(np.uint64)
                                for name in ("context", "shorter"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sequence_key(context, shorter).view(np.int64)), *batch.columns],
                names=["key", *batch.schema.names])

    return (documents.where("not held_out").select("text")
            .mapInArrow(task, "context long, shorter long, n long")
            .groupBy("context", "shorter").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .mapInArrow(with_key, "key long, context long, shorter long, n long"))


def fit_contexts(counts: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Test every context against the next shorter one and set the probabilities after it.

    ``known`` has key, n and log_p, the log probability of the last word, of
    the sequences one word shorter. Returns the same for ``counts``, with the
    ``gain`` over the shorter context, and the retained contexts: context, total,
    and ``left``, the log share for the words that the context has not seen often.

    The test compares twice the count times the divergence with its
    distribution under chance (chi-square, by a normal approximation four
    deviations out).
    """
    share = F.col("n") / F.col("total")
    parent = F.pow(F.lit(10.0), "parent")
    rows = (counts.join(known.select(F.col("key").alias("shorter"), F.col("log_p").alias("parent")), "shorter")
            .join(known.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
            .withColumn("own", (F.col("n") - DISCOUNT) / F.col("total")))
    rest, other = (F.greatest(1 - F.col(name), F.lit(TINY)) for name in ("seen", "expected"))
    divergence = F.col("inner") + rest * F.log(rest / other)
    contexts = (rows.groupBy("context").agg(
        F.first("total").alias("total"), F.count("*").alias("kinds"), F.sum("own").alias("own"),
        F.sum(share).alias("seen"), F.sum(parent).alias("expected"),
        F.sum(share * F.log(share / parent)).alias("inner"))
        .where(2 * F.col("total") * divergence > F.col("kinds") + 4 * F.sqrt(2 * F.col("kinds")))
        .select("context", "total",
                F.log10(F.greatest(1 - F.col("own"), F.lit(TINY)) / other).alias("left")))
    contexts, retained = written(contexts, "contexts"), F.col("left").isNotNull()
    fitted = rows.join(contexts.drop("total"), "context", "left").select(
        "key", "n", F.when(retained, F.log10("own")).otherwise(F.col("parent")).alias("log_p"),
        F.when(retained, F.log10("own") - F.col("parent") - F.col("left")).otherwise(0.0).alias("gain"))
    return fitted, contexts


@dataclass
class Totals:
    """Sums over all training words."""

    tokens: int
    vocabulary: int
    discount: float

    @classmethod
    def of(cls, words: DataFrame) -> Totals:
        tokens, vocabulary, once, twice = words.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
            F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
        return cls(tokens, vocabulary, once / (once + 2 * twice) if once and twice else 0.5)

    def log_p(self, n: Column) -> Column:
        """Log probability of a word without context, from its training count."""
        unknown = max(self.discount * self.vocabulary, 1e-9)
        return F.log10(F.when(n > 0, n - self.discount).otherwise(unknown) / max(self.tokens, 1))


def learn_values(documents: DataFrame, words: DataFrame, totals: Totals, least: int = LEAST,
                 longest_context: int = LONGEST_CONTEXT) -> DataFrame:
    """The tree as a table: key, value, n, and trained (n again, for single words only).

    ``documents`` has text and held_out, ``words`` the counts of all their words.
    """
    known = words.withColumn("log_p", totals.log_p(F.col("n")))
    parts = [known.select("key", F.col("log_p").alias("value"), "n", F.col("n").alias("trained"))]
    known = known.where(F.col("n") >= least)
    for length in range(2, longest_context + 2):
        counts = written(count_sequences(documents, known, length, least), "sequences")
        fitted, contexts = fit_contexts(counts, known)
        known, none = written(fitted, "fitted"), F.lit(None).cast("long")
        parts += [known.where("gain != 0").select("key", F.col("gain").alias("value"), "n", none.alias("trained")),
                  contexts.select(F.col("context").alias("key"), F.col("left").alias("value"),
                                  F.col("total").alias("n"), none.alias("trained"))]
    return (reduce(DataFrame.unionAll, parts).groupBy("key")
            .agg(F.sum("value").alias("value"), F.max("n").alias("n"), F.max("trained").alias("trained")))


@dataclass
class Frequent:
    """The values of frequent sequences by key, and a map of the other sequences that have one."""

    keys: np.ndarray
    values: np.ndarray
    trained: np.ndarray
    others: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The places of keys, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


def frequent_values(values: DataFrame, least: float) -> Frequent:
    """Collects the sequences that occur ``least`` times; callers choose it as a share of all words."""
    often = F.coalesce(F.col("n"), F.lit(0)) >= F.greatest(F.lit(least), F.lit(1.0))
    found = values.where(often).select("key", "value", F.coalesce("trained", F.lit(0)).alias("trained")).toPandas()
    keys = found["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Frequent(keys[order], found["value"].to_numpy(float)[order], found["trained"].to_numpy(np.int64)[order],
                    map_of(values.where(~often & F.col("trained").isNull())))


def score_texts(documents: DataFrame, held_out: Column, least: int = LEAST, min_share: float = MIN_SHARE,
                longest_context: int = LONGEST_CONTEXT) -> DataFrame:
    """Train on the documents not held out and score all.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by
    add-one word frequencies) and score, both log10 probabilities of the text.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"),
                            F.col("text").cast("string").alias("text"))
    words = written(count_words(rows), "words")
    totals = Totals.of(words)
    values = written(learn_values(rows, words, totals, least, longest_context), "values")
    shared = rows.sparkSession.sparkContext.broadcast(frequent_values(values, min_share * totals.tokens))
    base_total = float(np.log10(totals.tokens + totals.vocabulary + 1))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for block in blocks(batches):
            tokens, first = token_hashes(block.column("text"))
            text = np.repeat(np.arange(block.num_rows), np.diff(first))
            score = np.zeros(block.num_rows)
            rare, rare_text = [], []
            for length, (key, there) in enumerate(sequence_keys(np.append(END, tokens), longest_context + 1), 1):
                key, of = key[1:][there[1:]], text[there[1:]]
                at = frequent.find(key)
                found = at >= 0
                if found.any():
                    score += np.bincount(of[found], frequent.values[at[found]], block.num_rows)
                if length == 1:
                    count = np.where(found, frequent.trained[at], 0) if found.any() else at * 0
                    known = np.bincount(of, count > 0, block.num_rows)
                    base = np.bincount(of, np.where(found, np.log10(count + 1.0) - base_total, 0), block.num_rows)
                    other = ~found
                else:
                    other = ~found & is_set(frequent.others, key)
                rare.append(key[other])
                rare_text.append(of[other])
            key, of = np.concatenate(rare), np.concatenate(rare_text)
            ends = np.append(0, np.cumsum(np.bincount(of, minlength=block.num_rows)))
            yield pa.RecordBatch.from_arrays([
                *(block.column(name) for name in ("row", "doc_id", "held_out")),
                pa.array(np.diff(first)), *map(pa.array, (known, base, score)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(key[np.argsort(of, kind="stable")].view(np.int64)))],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])

    scored = written(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        task, "row long, doc_id long, held_out boolean, n_tokens long, known double, base double, "
              "score double, rare array<long>"), "scored")
    rest = (scored.select("row", F.explode("rare").alias("key"))
            .join(values.select("key", "value", "trained"), "key").groupBy("row")
            .agg(F.count_if(F.col("trained") > 0).alias("more_known"), F.sum("value").alias("more_score"),
                 F.sum(F.log10(F.col("trained") + 1) - base_total).alias("more_base")))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(int(totals.tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids is held out from training."""
    return score_texts(read(spark, root, "documents"), fold("doc_id", 7) == 2)
