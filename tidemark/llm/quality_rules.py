"""Quality rules: repetition limits and a line labeller decide which documents stay.

A linear-chain conditional random field labels every line that has a word as
content or boilerplate from the shape of the line (symbols, capitals,
repeated words) and its neighbours. A document stays if it passes the
repetition limits and most of its words lie in content lines.

The field is trained on documents labelled good or bad, whose lines all take
the document's label. At most ``per_class`` documents of either label are
used; the statistics and verdicts cover every document and its whole text.

Null and empty texts have no words and are rejected. Rows with equal or null
ids are judged one by one. Without labelled documents every line counts as
content, and only the repetition limits decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.arrays import (BYTE_VALUES, SPACE, Texts, Words, blocks, mix, range_hashes,
                                 spread, window_hashes, within)
from tidemark.llm.tables import labelled_sample, read

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARKS = SYMBOLS | np.isin(np.arange(256), list(b"!~^=@_{}[]\\"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, content_share double")


@dataclass
class LineField:
    """Weights of the content label, and scores of moving from label to label."""

    weights: np.ndarray
    moves: np.ndarray


@dataclass
class Lines:
    """Lines with a word: features, word counts, and each text's first line."""

    features: np.ndarray
    words: np.ndarray
    first: np.ndarray
    repeated: np.ndarray


def text_lines(texts: Texts, words: Words, hashes: np.ndarray) -> Lines:
    start, end, _ = texts.runs(texts.data == 10)
    first_word, last_word = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    worded = last_word > first_word
    start, end, first_word, last_word = (x[worded] for x in (start, end, first_word, last_word))
    count = last_word - first_word
    first = np.searchsorted(start, texts.bounds)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key = mix(range_hashes(BYTE_VALUES[texts.data], start, end) + text.astype(np.uint64))
    earlier = np.ones(len(key), dtype=bool)
    earlier[np.unique(key, return_index=True)[1]] = False

    def share(flags: np.ndarray, low: np.ndarray, high: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (sums[high] - sums[low]) / np.maximum(of, 1)

    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    size = share(~SPACE[texts.data], start, end, np.ones(len(start)))
    features = np.column_stack((
        np.ones(len(start)),
        share(MARKS[texts.data], start, end, count),
        share(UPPER[texts.data], start, end, size),
        share(DIGIT[texts.data], start, end, size),
        share(same, first_word, last_word, count),
        np.minimum(size / np.maximum(count, 1), 20) / 10,
        np.minimum(np.log1p(count), 4) / 4,
        earlier))
    features[:, 1] = np.minimum(features[:, 1], 3)
    repeated = np.bincount(text[earlier], minlength=len(first) - 1)
    return Lines(features, count, first, repeated)


def _steps(first: np.ndarray) -> list[np.ndarray]:
    """Line numbers by place in their text: all first lines, all second lines, ..."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, ordered = first[:-1][order], -length[order]
    return [start[:np.searchsorted(ordered, -t, side="left")] + t
            for t in range(int(length.max(initial=0)))]


def label_lines(field: LineField, lines: Lines) -> np.ndarray:
    """The most likely labelling of every text's lines; true marks content."""
    steps, gain = _steps(lines.first), lines.features @ field.weights
    best = np.zeros((len(gain), 2))
    source = np.zeros((len(gain), 2), dtype=np.int8)
    for t, now in enumerate(steps):
        unary = np.column_stack((np.zeros(len(now)), gain[now]))
        if t:
            paths = best[now - 1][:, :, None] + field.moves
            source[now] = paths.argmax(axis=1)
            unary += paths.max(axis=1)
        best[now] = unary
    label = best.argmax(axis=1)
    for t in range(len(steps) - 1, 0, -1):
        now = steps[t]
        label[now - 1] = source[now, label[now]]
    return label == 1


def fit_field(lines: Lines, content: np.ndarray, rounds: int = 150, ridge: float = 0.05,
              chain: int = 100) -> LineField:
    """Maximum-likelihood weights by gradient steps with forward-backward sums.

    Long texts are trained on as chains of at most ``chain`` lines, so a
    round takes a bounded number of steps.
    """
    cuts = [np.arange(a, b, chain) for a, b in zip(lines.first[:-1], lines.first[1:]) if b > a]
    first = np.concatenate([*cuts, lines.first[-1:]])
    steps, features, label = _steps(first), lines.features, content.astype(int)
    n, size = len(features), features.shape[1]
    inner = np.setdiff1d(np.arange(n), first[:-1])
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (label[inner - 1], label[inner]), 1)
    seen = features.T @ label
    theta, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for i in range(1, rounds + 1):
        unary = np.column_stack((np.zeros(n), features @ theta[:size]))
        moves = theta[size:].reshape(2, 2)
        ahead, back = unary.copy(), np.zeros((n, 2))
        for now in steps[1:]:
            ahead[now] += np.logaddexp.reduce(ahead[now - 1][:, :, None] + moves, axis=1)
        for now in steps[:0:-1]:
            back[now - 1] = np.logaddexp.reduce(
                moves + (unary[now] + back[now])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead + back, axis=1)
        expected = np.exp(ahead + back - total[:, None])[:, 1]
        pairs = np.exp(ahead[inner - 1][:, :, None] + moves
                       + (unary[inner] + back[inner])[:, None, :] - total[inner][:, None, None])
        slope = np.concatenate((seen - features.T @ expected,
                                (seen_moves - pairs.sum(axis=0)).ravel())) / n
        slope -= ridge * theta / len(first)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += 0.2 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return LineField(theta[:size], theta[size:].reshape(2, 2))


def learn_field(documents: DataFrame, labels: DataFrame, per_class: int = 400) -> LineField | None:
    """Train the line labeller on a bounded sample of labelled documents."""
    sample = labelled_sample(documents, labels, "quality", per_class).toPandas()
    sample = sample.sort_values("doc_id", kind="stable")
    if sample["label"].nunique() < 2:
        return None
    texts = Texts.of(pa.array(sample["text"], pa.large_string()))
    words = Words.of(texts)
    lines = text_lines(texts, words, words.hashes())
    content = np.repeat(sample["label"].to_numpy() == 1, np.diff(lines.first))
    return fit_field(lines, content) if len(content) else None


def judge(column: pa.Array, field: LineField | None) -> dict[str, np.ndarray]:
    """The statistics and the verdict of every text of a block."""
    texts = Texts.of(column)
    words = Words.of(texts)
    hashes = words.hashes()
    lines = text_lines(texts, words, hashes)
    n_words = np.diff(words.first)
    space = SPACE[texts.data]

    triple = within(words.first, 3)
    text = words.text_of()
    key = mix(window_hashes(hashes, 3)[triple] + text[triple].astype(np.uint64))
    order = np.argsort(key)
    ordered = key[order]
    twin = ordered[1:] == ordered[:-1]
    again = np.zeros(len(key), dtype=bool)
    again[order[1:][twin]] = True
    again[order[:-1][twin]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    covered[spread(triple[again], np.full(again.sum(), 3))] = True
    repeated = np.bincount(text[covered], minlength=len(n_words))

    content = label_lines(field, lines) if field else np.ones(len(lines.words), dtype=bool)
    line_text = np.repeat(np.arange(len(n_words)), np.diff(lines.first))
    content_words = np.bincount(line_text, lines.words * content, minlength=len(n_words))
    share = content_words / np.maximum(n_words, 1)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": texts.per_text(~space & (texts.data & 0xC0 != 0x80)),
            "n_symbols": texts.per_text(SYMBOLS[texts.data]), "n_dup_lines": lines.repeated,
            "n_repeat_words": repeated, "base_failed": failed,
            "kept": ~failed & (share >= MIN_CONTENT_SHARE), "content_share": share}


def measure_documents(documents: DataFrame, field: LineField | None) -> DataFrame:
    """One row per document: word, symbol and repetition counts, and whether it stays."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": block.column("doc_id"), **judge(block.column("text"), field)})

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(task, RESULT)


def keep_documents(documents: DataFrame, field: LineField | None) -> DataFrame:
    """The documents that stay, with all their columns."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.filter(pa.array(judge(block.column("text"), field)["kept"]))

    return documents.mapInArrow(task, documents.schema)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and the keep-or-drop verdict of every document."""
    documents = read(spark, root, "documents")
    return measure_documents(documents, learn_field(documents, read(spark, root, "labels")))
