"""Quality score from compression: does a text compress better with good or with bad examples?

Two zstandard dictionaries are trained, one on labelled good texts and one
on bad ones. A text is compressed in pieces with either dictionary; the
difference of the two sizes over their sum, put through a logistic curve,
is the probability that the text is good.

The dictionaries come from one half of a sample of at most ``per_class``
documents of either label, the curve from the other half. Null and empty
texts compress to nothing with both and get the curve's value at zero.
Without labelled documents of both kinds every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Texts, blocks
from tidemark.llm.logistic import apply_curve, fit_curve
from tidemark.llm.tables import fold, labelled_sample, read

PIECE_BYTES = 512
DICTIONARY_BYTES = 64 << 10
RESULT = "doc_id long, held_out boolean, score double, predicted int"


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    curve: tuple[float, float]


def pieces(text: bytes) -> list[bytes]:
    """The whole text in pieces short enough for the dictionary to matter in each."""
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def compressor(examples: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(examples)
    return zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False,
                                    write_dict_id=False)


def size_difference(texts: Texts, good: bytes, bad: bytes) -> np.ndarray:
    """Size with the bad examples minus size with the good ones, over their sum."""
    data, bounds = texts.data.tobytes(), texts.bounds.tolist()
    first, second = compressor(good), compressor(bad)
    out = np.zeros(len(bounds) - 1)
    for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        parts = pieces(data[low:high])
        with_good = sum(len(first.compress(part)) for part in parts)
        with_bad = sum(len(second.compress(part)) for part in parts)
        out[i] = (with_bad - with_good) / max(1, with_bad + with_good)
    return out


def train_examples(texts: pd.Series) -> bytes:
    parts = [part for text in texts for part in pieces((text or "").encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too few examples to choose from: take them as they are
        return b"\n".join(parts)[:DICTIONARY_BYTES] or b"\n" * 8


def fit(sample: pd.DataFrame) -> CompressionModel | None:
    """Fit from rows of text and label (1 good, 0 bad)."""
    if sample["label"].nunique() < 2:
        return None
    sample = sample.sort_values("doc_id", kind="stable").reset_index(drop=True)
    half = sample.groupby("label").cumcount() % 2 == 0
    good, bad = (train_examples(sample.loc[half & (sample["label"] == side), "text"])
                 for side in (1, 0))
    rest = sample if half.all() else sample[~half]
    texts = Texts.of(pa.array(rest["text"], pa.large_string()))
    curve = fit_curve(size_difference(texts, good, bad), rest["label"].to_numpy())
    return CompressionModel(good, bad, curve)


def score_documents(documents: DataFrame, model: CompressionModel | None,
                    held_out: Column) -> DataFrame:
    """The probability of being good, for every document."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = Texts.of(block.column("text"))
            score = (apply_curve(model.curve, size_difference(texts, model.good, model.bad))
                     if model else np.full(block.num_rows, 0.5))
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "held_out": block.column("held_out"),
                "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(task, RESULT)


def document_compression_quality(spark: SparkSession, root: str,
                                 per_class: int = 1500) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    documents, held_out = read(spark, root, "documents"), fold("doc_id", 3) == 1
    sample = labelled_sample(documents, read(spark, root, "labels"), "quality", per_class,
                             where=~held_out)
    return score_documents(documents, fit(sample.toPandas()), held_out)
