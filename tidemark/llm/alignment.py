"""Aligning the tokens of two tokenizers and measuring how steadily they pair up.

Texts are grouped by their full text first, so each distinct text is encoded
and aligned once, however many copies it has. A group of an alignment runs
from one place where tokens of both tokenizers end to the next; all tokens of
one side are linked with all of the other side in the same group. For every
pair of token ids the corpus-wide count is the number of documents that hold it
linked: the distinct texts count with their number of copies. At last the
measures of every text are joined to the ids of its documents.

Both tokenizers end a token before a blank that follows a word, so texts are
cut there, and a worker process encodes every distinct word once. Pairs
that make up at least ``FREQUENT_SHARE`` of all pairs of documents and token
ids are looked up in memory (there are at most 1 / ``FREQUENT_SHARE`` of them,
however large the corpus is); the texts' other pairs are joined to the table of
counts.

Null and empty texts have no tokens, nor do texts whose tokens do not spell
them: all their measures are zero. Rows with equal ids are documents of their
own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.arrays import Texts, blocks, spread
from tidemark.llm.packing import tokenizer_definition
from tidemark.llm.pretokens import Parts, word_starts
from tidemark.llm.tables import read, written

FREQUENT_SHARE = 2.0 ** -20
#: A pair is the first tokenizer's id times this, plus the second's id.
PAIR = 1 << 32
#: Of groups with more links than this, equal pairs are counted instead of listed.
LARGE_GROUP = 10_000
ID_DIGITS = 7
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for
    the letters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {
        chr(256 + i): byte for i, byte in enumerate(others)}


class WordTokens(dict):
    """The ids of words by both tokenizers, by hash, for up to ``memory`` words.

    A word is a blank and what follows it up to the next word. Its record is
    32-bit numbers: how many ids the first tokenizer gives, those ids, and the
    ids of the second. A word that its tokens do not spell has a single zero.
    """

    def __init__(self, definition: str, model: bytes, memory: int = 1_000_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        entries = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.first_bytes[i] = bytes(letters[x] for x in entry)
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i)
                             else piece.replace("▁", " ").encode() for i, piece in pieces]
        self.sizes = [np.array(list(map(len, x))) for x in (self.first_bytes, self.second_bytes)]
        self.memory = memory

    def learn(self, keys: list[int], words: list[bytes]) -> None:
        """Encode words never met before."""
        for low in range(0, len(words), 1000):
            some = words[low:low + 1000]
            texts = [word.decode() for word in some]
            first = self.first.encode_batch_fast(texts, add_special_tokens=False)
            # The second tokenizer adds the blank before a text itself, but not to an empty one.
            second = self.second.encode([text[1:] for text in texts], num_threads=1)
            for key, word, found, b in zip(keys[low:low + 1000], some, first, second):
                a, b = found.ids, b or [self.second.piece_to_id("▁")]
                spelt = (b"".join([self.first_bytes[i] for i in a]) == word
                         == b"".join([self.second_bytes[i] for i in b]))
                self[key] = array("I", [len(a), *a, *b] if spelt else [0]).tobytes()

    def find(self, parts: Parts) -> tuple[list[bytes], np.ndarray]:
        """The records of a block's distinct words, and the number of each word's own."""
        hashes, first, number = np.unique(parts.hashes, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self) > self.memory:
            self.clear()
        new = [i for i, key in enumerate(keys) if key not in self]
        self.learn([keys[i] for i in new], [parts[part] for part in first[new]])
        return [self[key] for key in keys], number


@lru_cache(maxsize=1)
def word_tokens(definition: str, model: bytes) -> WordTokens:
    """The process's words, which stay known from task to task."""
    return WordTokens(definition, model)


class AlignedWords:
    """The groups and links of many words at once.

    ``counts`` has a column per word with its tokens of each side, groups and
    links, ``spelt`` tells whether it has tokens. ``pairs`` are its linked
    pairs, from ``first_pair`` on, each with the number of links it stands for.
    """

    def __init__(self, records: list[bytes], sizes: list[np.ndarray]):
        flat = np.frombuffer(b"".join(records), np.uint32).astype(np.int64)
        length = np.array([len(x) // 4 for x in records], dtype=np.int64)
        start = np.cumsum(length) - length
        n_a = flat[start]
        n_b = length - 1 - n_a
        self.spelt = n_a > 0
        ids = [flat[spread(start + 1, n_a)], flat[spread(start + 1 + n_a, n_b)]]
        # Both sides spell the same words, so their tokens end at places of the same bytes.
        ends = [np.cumsum(size[x]) for x, size in zip(ids, sizes)]
        n_bytes = int(ends[0][-1]) if len(ends[0]) else 0
        cut = np.zeros(n_bytes + 1, dtype=np.int8)
        for end in ends:
            cut[end] += 1
        before = np.cumsum(cut == 2)
        groups = [before[end - 1] for end in ends]
        n_groups = int(before[-1])
        held = [np.bincount(x, minlength=n_groups) for x in groups]
        word = np.zeros(n_groups, dtype=np.int64)
        word[groups[0]] = np.repeat(np.arange(len(records)), n_a)
        links = held[0] * held[1]
        sums = [np.bincount(word, x, len(records)).astype(np.int64) for x in (None, links)]
        self.counts = np.array([n_a, n_b, *sums])
        self.shown = self._shown(ids, groups, word, len(records))

        large = links > LARGE_GROUP
        first = [np.cumsum(x) - x for x in held]
        number = np.where(large, 0, links)
        owner = np.repeat(np.arange(n_groups), number)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
        a, b = np.divmod(place, held[1][owner])
        pairs = ids[0][first[0][owner] + a] * PAIR + ids[1][first[1][owner] + b]
        times = None
        if large.any():
            times = np.ones(len(pairs), dtype=np.int64)
            for group in np.flatnonzero(large):
                (a, n), (b, m) = (np.unique(x[low[group]:low[group] + size[group]],
                                            return_counts=True)
                                  for x, low, size in zip(ids, first, held))
                pairs = np.append(pairs, np.add.outer(a * PAIR, b))
                times = np.append(times, np.outer(n, m))
                owner = np.append(owner, np.full(len(a) * len(b), group))
            order = np.argsort(owner, kind="stable")
            pairs, times, owner = pairs[order], times[order], owner[order]
        self.pairs, self.times = pairs, times
        self.first_pair = np.searchsorted(word[owner], np.arange(len(records) + 1))

    @staticmethod
    def _shown(ids: list[np.ndarray], groups: list[np.ndarray], word: np.ndarray,
               n_words: int) -> list[bytes]:
        """Every word's groups as text: ids joined by commas, sides by bars, groups by semicolons."""
        side = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
        order = np.argsort(side, kind="stable")  # merges two sorted runs
        side, number = side[order], np.concatenate(ids)[order]
        owner = word[side // 2]
        letters = np.zeros((len(side), ID_DIGITS + 1), dtype=np.uint8)
        rest = number
        for place in range(ID_DIGITS - 1, -1, -1):
            letters[:, place] = np.where((rest > 0) | (place == ID_DIGITS - 1), rest % 10 + 48, 0)
            rest = rest // 10
        same, near = side[1:] == side[:-1], side[1:] // 2 == side[:-1] // 2
        letters[:-1, -1] = np.where(same, ord(","), np.where(near, ord("|"), np.where(
            owner[1:] == owner[:-1], ord(";"), 0)))
        used = letters > 0
        text = letters[used].tobytes()
        ends = np.append(0, np.cumsum(used.sum(axis=1)))
        bounds = ends[np.searchsorted(owner, np.arange(n_words + 1))].tolist()
        return [text[low:high] for low, high in zip(bounds[:-1], bounds[1:])]


def align_block(texts: pa.Array, known: WordTokens) -> dict[str, object]:
    """Measures, groups_sha256, and the distinct pairs of every text with their numbers of links."""
    block = Texts.of(pc.binary_join_element_wise("", texts.cast(pa.string()), " "))
    parts = Parts(block, word_starts(block))
    records, number = known.find(parts)
    words = AlignedWords(records, known.sizes)
    n = len(texts)
    text_of = np.repeat(np.arange(n), np.diff(parts.first))
    kept = np.bincount(text_of, ~words.spelt[number], n) == 0
    kept &= np.diff(block.bounds) > 1
    out = {name: np.where(kept, np.bincount(text_of, count[number], n), 0).astype(np.int64)
           for name, count in zip(MEASURES, words.counts)}
    order = number.tolist()
    out["groups_sha256"] = [
        hashlib.sha256(b";".join([words.shown[i] for i in order[low:high]])).hexdigest()
        if keep else ""
        for keep, low, high in zip(kept, parts.first[:-1].tolist(), parts.first[1:].tolist())]

    used = np.flatnonzero(kept[text_of])
    length = np.diff(words.first_pair)[number[used]]
    place = spread(words.first_pair[:-1][number[used]], length)
    distinct, pair = np.unique(words.pairs, return_inverse=True)
    # Sorting single numbers brings equal pairs of a text together.
    key = np.repeat(text_of[used], length) * len(distinct) + pair[place]
    if words.times is None:
        key, links = np.unique(key, return_counts=True)
    else:
        order = np.argsort(key)
        key, first = np.unique(key[order], return_index=True)
        links = np.add.reduceat(words.times[place][order], first)
    owner, pair = np.divmod(key, max(len(distinct), 1))
    ends = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
    out["pairs"] = pa.ListArray.from_arrays(ends, pa.array(distinct[pair]))
    out["links"] = pa.ListArray.from_arrays(ends, pa.array(links))
    return out


def text_key(text: str) -> F.Column:
    """128 bits that stand for a text where documents are joined to it."""
    return F.unhex(F.md5(F.col(text)))


def align_texts(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per distinct text: its key, number of copies, measures and linked pairs."""
    shared = documents.sparkSession.sparkContext.broadcast((definition, model))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokens(*shared.value)
        for block in blocks(batches):
            yield pa.RecordBatch.from_pydict(
                {"text_key": block.column("text_key"), "copies": block.column("copies")}
                | align_block(block.column("text"), known))

    return (documents.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
            .select(text_key("text").alias("text_key"), "copies", "text")
            .mapInArrow(task, "text_key binary, copies long, n_a long, n_b long, n_groups long, "
                              "n_links long, groups_sha256 string, pairs array<long>, "
                              "links array<long>"))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """pair, n: the documents that hold it linked, and best: no pair of its first id has more."""
    counts = written(aligned.select("copies", F.explode("pairs").alias("pair"))
                     .groupBy("pair").agg(F.sum("copies").alias("n"))
                     .withColumn("a", F.expr(f"pair div {PAIR}")), "pair_counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    return written(counts.join(highest, "a").select(
        "pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pairs")


def score_links(aligned: DataFrame, counts: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Every text's n_best, its links with the best count of their first id, and count_sum."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= share * total).toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        tuple(frequent[name].to_numpy() for name in ("pair", "n", "best")))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            column = batch.column("pairs")
            pairs, links = column.flatten().to_numpy(), batch.column("links").flatten().to_numpy()
            owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            at, rare = at[found], np.flatnonzero(~found)
            ends = np.searchsorted(owner[rare], np.arange(len(column) + 1))
            sums = np.zeros((2, len(column)), dtype=np.int64)
            np.add.at(sums[0], owner[found], links[found] * best[at])
            np.add.at(sums[1], owner[found], links[found] * count[at])
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in ("text_key", *MEASURES, "groups_sha256")},
                "n_best": sums[0], "count_sum": sums[1],
                **{name: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[rare]))
                   for name, values in (("pairs", pairs), ("links", links))}})

    scored = written(aligned.drop("copies").mapInArrow(
        task, "text_key binary, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, n_best long, count_sum long, pairs array<long>, "
              "links array<long>"), "scored_texts")
    rest = (scored.select("text_key", F.explode(F.arrays_zip("pairs", "links")).alias("x"))
            .select("text_key", "x.pairs", "x.links")
            .join(counts.withColumnRenamed("pair", "pairs"), "pairs").groupBy("text_key")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("links") * F.col("n")).alias("more_sum")))
    return scored.join(rest, "text_key", "left").select(
        "text_key", *MEASURES,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def align_tokenizers(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document: tokens of both sides, groups, links, and how common its links are.

    ``definition`` is the text of a byte-level BPE tokenizer file, ``model`` a
    sentence-piece BPE model with byte pieces, whose pieces have blanks only
    at their start.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))
    aligned = written(align_texts(rows, definition, model), "aligned_texts")
    scored = score_links(aligned, count_pairs(aligned))
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in (*MEASURES, "n_best", "count_sum")]
    return (rows.select("doc_id", text_key("text").alias("text_key"))
            .join(scored, "text_key", "left")
            .select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file's bytes, read here so that executors need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer align on every document."""
    return align_tokenizers(read(spark, root, "documents"),
                            tokenizer_definition(name="byte_bpe_50k.json"), piece_model())
