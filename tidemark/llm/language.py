"""Language identification with one character language model per language.

Every language gets an interpolated Kneser-Ney model over the letters of
lower-cased words, kept as sorted arrays of packed n-grams. A text is given
the language whose model has the lowest cross-entropy per letter. The lead
over the runner-up, put through a curve fitted on texts kept out of the
counts, is the probability that the choice is right, and a text less
predictable than nearly all of those texts is marked as not accepted.

The models learn from about ``per_language`` documents of each language,
chosen by a hash of their ids. Texts without a letter, empty and null ones
included, are ``und`` with score 0. Without any labelled language every text
is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Texts, blocks, mix, range_hashes, spread
from tidemark.llm.logistic import apply_curve, fit_curve
from tidemark.llm.tables import fold, read

ORDER = 4
EDGE = 1
#: Letters outside the basic plane share this code, so an n-gram fits 64 bits.
RARE = 0xFFFF
UNDETERMINED = "und"
RESULT = "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean"
_letters: list[np.ndarray] = []


def is_letter() -> np.ndarray:
    """Which code points are letters, as a table made once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


@dataclass
class Spelling:
    """Packed n-grams of the distinct words of a block, and how each text uses the words."""

    grams: np.ndarray
    gram_word: np.ndarray
    word_of: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Spelling:
        texts = [(text or "").lower() for text in column.to_pylist()]
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate(([0], np.cumsum([len(text) for text in texts], dtype=np.int64)))
        start, end, first = Texts(codes, bounds).runs(~is_letter()[codes])
        _, chosen, word_of = np.unique(range_hashes(mix(codes), start, end), return_index=True,
                                       return_inverse=True)
        start, length = start[chosen], end[chosen] - start[chosen]
        # Each word stands behind ORDER - 1 edges and before one.
        room = length + ORDER
        place = np.cumsum(room) - room
        padded = np.full(int(room.sum()), EDGE, dtype=np.uint64)
        padded[spread(place + ORDER - 1, length)] = np.minimum(codes[spread(start, length)], RARE)
        at = spread(place, length + 1)
        grams = np.zeros(len(at), dtype=np.uint64)
        for i in range(ORDER):
            grams = (grams << np.uint64(16)) | padded[at + i]
        return cls(grams, np.repeat(np.arange(len(length)), length + 1), word_of, first)


def count_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    spelling = Spelling.of(column)
    uses = np.bincount(spelling.word_of, minlength=int(spelling.gram_word.max(initial=-1)) + 1)
    grams, inverse = np.unique(spelling.grams, return_inverse=True)
    return grams, np.bincount(inverse, uses[spelling.gram_word], len(grams)).astype(np.int64)


def tail(grams: np.ndarray, width: int) -> np.ndarray:
    """The last ``width`` letters of packed n-grams."""
    return grams & np.uint64((1 << (16 * width)) - 1)


class KneserNey:
    """Interpolated Kneser-Ney probabilities from counts of full-length n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for width in range(ORDER, 0, -1):
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order].astype(float)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            history, inverse = np.unique(grams >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(inverse, counts), np.bincount(inverse)
            self.levels.append((width, grams, (counts - discount) / total[inverse], history,
                                discount * kinds / total))
            # Lower orders count in how many different contexts an n-gram was seen.
            grams, counts = np.unique(tail(grams, width - 1), return_counts=True)
        self.letters = len(self.levels[-1][1]) + 1

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """P(last letter | letters before it) of packed n-grams."""
        p = np.full(len(grams), 1 / self.letters)
        for width, known, share, history, left in reversed(self.levels):
            gram = tail(grams, width)
            p = p * _look_up(history, left, gram >> np.uint64(16), 1.0)
            p += _look_up(known, share, gram, 0.0)
        return p


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass
class LanguageModel:
    languages: list[str]
    models: list[KneserNey]
    curve: tuple[float, float] = (1.0, 0.0)
    highest_entropy: float = np.inf

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of every text (rows) by every language, and letter counts."""
        spelling = Spelling.of(column)
        grams, inverse = np.unique(spelling.grams, return_inverse=True)
        n_words = int(spelling.gram_word.max(initial=-1)) + 1
        text = np.repeat(np.arange(len(column)), np.diff(spelling.first))
        length = np.bincount(spelling.gram_word, minlength=n_words)
        letters = np.bincount(text, length[spelling.word_of], len(column))
        out = np.zeros((len(column), len(self.models)))
        for i, model in enumerate(self.models):
            cost = -np.log(model.probabilities(grams))
            word = np.bincount(spelling.gram_word, cost[inverse], n_words)
            out[:, i] = np.bincount(text, word[spelling.word_of], len(column))
        return out / np.maximum(letters, 1)[:, None], letters

    def predict(self, column: pa.Array) -> pd.DataFrame:
        if not self.models:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "accepted": False},
                                index=range(len(column)))
        entropy, letters = self.entropies(column)
        best = entropy.argmin(axis=1)
        known = letters > 0
        lowest = entropy[np.arange(len(best)), best]
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array(self.languages, dtype=object)[best], UNDETERMINED),
            "score": np.where(known, apply_curve(self.curve, lead(entropy, letters)), 0.0),
            "accepted": known & (lowest <= self.highest_entropy)})


def lead(entropy: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How far the best language is ahead of the next, growing slowly with length."""
    if entropy.shape[1] < 2:
        return np.log1p(letters)
    two = np.partition(entropy, 1, axis=1)
    return (two[:, 1] - two[:, 0]) * np.log1p(letters)


def learn_languages(documents: DataFrame, per_language: int = 1500,
                    rejected_share: float = 0.001, max_languages: int = 1000) -> LanguageModel:
    """Fit the models on a bounded sample of documents with a known language.

    With more than ``max_languages`` different labels the most common ones are
    learned.

    A fifth of the sample is kept out of the counts to fit the curve and the
    entropy limit, which ``rejected_share`` of those texts exceed.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = F.broadcast(known.groupBy("lang").count().orderBy(F.desc("count"), "lang")
                        .limit(max_languages))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    sample = (known.join(sizes, "lang").where(place * F.col("count") < per_language)
              .select("lang", "text", (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)) == 0)
                      .alias("kept_out")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            names = block.column("lang").to_pandas()
            for name, rows in names.groupby(names).groups.items():
                grams, counts = count_grams(block.column("text").take(pa.array(rows)))
                yield pa.RecordBatch.from_pydict(
                    {"lang": [name] * len(grams), "gram": grams.view(np.int64), "n": counts})

    counts = (sample.where("not kept_out").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    parts = sorted(counts.groupby("lang"), key=lambda part: part[0])
    model = LanguageModel([name for name, _ in parts], [
        KneserNey(part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy())
        for _, part in parts])
    checks = sample.where("kept_out").select("lang", "text").toPandas()
    if model.models and len(checks):
        texts = pa.array(checks["text"], pa.large_string())
        entropy, letters = model.entropies(texts)
        right = np.array(model.languages, dtype=object)[entropy.argmin(axis=1)] == checks["lang"]
        # Without a lead the choice is a coin toss: one pair of such cases anchors the curve.
        model.curve = fit_curve(np.append(lead(entropy, letters), (0, 0)),
                                np.append(right.to_numpy().astype(int), (0, 1)))
        if (letters > 0).any():
            model.highest_entropy = float(
                np.quantile(entropy.min(axis=1)[letters > 0], 1 - rejected_share))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel, held_out: Column) -> DataFrame:
    """The most likely language of every document, from its text alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=6 << 20):
            found = shared.value.predict(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("held_out"),
                 *(pa.array(found[name]) for name in found)],
                names=["doc_id", "held_out", *found])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(task, RESULT)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    documents, held_out = read(spark, root, "documents"), fold("doc_id", 4) == 2
    return identify_languages(documents, learn_languages(documents.where(~held_out)), held_out)
