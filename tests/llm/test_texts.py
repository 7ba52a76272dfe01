"""Scores, languages, repeats and packing against brute force, round trips and held-out rows."""

import math
import os
import zlib
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import words
from tidemark.llm import (compression_quality, earlier_copies, language, packing, repeated_passages,
                          suffix_tree)
from tidemark.llm.tables import fold, read
from tidemark.llm.tokens import WordTokenizer


def lower(text):
    return "".join(x.lower() if x.isascii() else x for x in text or "")


def test_base_scores_match_word_counts(documents):
    got = suffix_tree.score_texts(documents, F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False)))
    rows = [(i, [*words(lower(text)), None]) for i, text in
            documents.select("doc_id", "text").collect()]
    counts = Counter(w for i, found in rows if i is None or i % 3 != 1 for w in found)
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    expected = Counter((i, len(found), sum(counts[w] > 0 for w in found),
                        round(sum(math.log10(counts[w] + 1) - total for w in found), 4))
                       for i, found in rows)
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4))
                   for r in got.collect()) == expected


class CountedTree:
    """A suffix tree by plain dictionaries, over texts given as lists of words that end in None."""

    def __init__(self, texts, least, longest):
        self.longest = longest
        self.counts = Counter(
            tuple(text[i:i + n]) for text in ([None, *x] for x in texts) for n in range(1, longest + 2)
            for i in range(n == 1, len(text) - n + 1))
        self.words = {x[0]: n for x, n in self.counts.items() if len(x) == 1}
        self.total = sum(self.words.values())
        once, twice = (sum(n == x for n in self.words.values()) for x in (1, 2))
        self.discount = once / (once + 2 * twice) if once and twice else 0.5
        self.after = defaultdict(dict)
        for found, n in self.counts.items():
            if n >= least:
                self.after[found[:-1]][found[-1]] = n
        self.retained = {}
        for context in sorted(filter(None, self.after), key=len):
            self.retained[context] = self.tested(context)

    def tested(self, context):
        """What a retained context leaves to the shorter one, or None."""
        total, seen = self.counts[context], self.after[context]
        parent = {w: self.chance(context[1:], w) for w in seen}
        rest, other = (max(1 - sum(x), 1e-12) for x in ([n / total for n in seen.values()], parent.values()))
        divergence = rest * math.log(rest / other) + sum(
            n / total * math.log(n / total / parent[w]) for w, n in seen.items())
        if 2 * total * divergence <= len(seen) + 4 * math.sqrt(2 * len(seen)):
            return None
        return max(1 - sum(n - 0.75 for n in seen.values()) / total, 1e-12) / other

    def chance(self, context, word):
        if not context:
            known = self.words.get(word, 0)
            return (known - self.discount if known else self.discount * len(self.words)) / self.total
        left = self.retained.get(context)
        if left is None:
            return self.chance(context[1:], word)
        if word in self.after[context]:
            return (self.after[context][word] - 0.75) / self.counts[context]
        return left * self.chance(context[1:], word)

    def score(self, text):
        text = [None, *text]
        return sum(math.log10(self.chance(tuple(text[max(0, i - self.longest):i]), text[i]))
                   for i in range(1, len(text)))


def rule_texts(seed, texts):
    """Made-up texts of few words in which one to three words often settle the next."""
    draw = np.random.default_rng(seed)
    rules = {("a",): "b", ("c", "a"): "d", ("e", "c", "a"): "f"}
    for i in range(texts):
        text = []
        for _ in range(int(draw.integers(0, 80))):
            sure = [rules[x] for n in (3, 2, 1) if (x := tuple(text[-n:])) in rules]
            text.append(sure[0] if sure and draw.random() < 0.9 else
                        str(draw.choice([*"aaccceeg", f"rare{draw.integers(40)}"])))
        yield i, " ".join(text)


@pytest.mark.parametrize("min_share", [1e-6, 0.02, 1.0])
def test_suffix_tree_scores_match_brute_force(spark, min_share):
    rows = [*rule_texts(1, 150), (None, None), (7, "a never seen"), (7, "a never seen"), (8, "")]
    got = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                  F.coalesce(F.col("doc_id") % 7 == 0, F.lit(False)), min_share=min_share)
    split = [(i, [*words(text), None]) for i, text in rows]
    tree = CountedTree([text for i, text in split if i is None or i % 7], least=5, longest=3)
    assert {len(x) for x, left in tree.retained.items() if left is not None} == {1, 2, 3}
    for context, left in tree.retained.items():
        if left is not None and context[-1] is not None:
            assert sum(tree.chance(context, w) for w in [*tree.words, "stranger"]) == pytest.approx(1)
    assert Counter((r["doc_id"], r["n_tokens"], round(r["score"], 6)) for r in got.collect()) == Counter(
        (i, len(text), round(tree.score(text), 6)) for i, text in split)


def test_a_larger_corpus_keeps_every_candidate_context(spark):
    small = spark.createDataFrame([*rule_texts(2, 40)], "doc_id long, text string") \
        .withColumn("held_out", F.lit(False))
    other = small.withColumn("text", F.expr("regexp_replace(text, '([a-z]+)', 'x$1')"))
    large = reduce(lambda a, b: a.unionAll(b), [other] * 60, small)

    def candidates(documents):
        known = suffix_tree.count_words(documents).where("n >= 5")
        pairs = suffix_tree.count_sequences(documents, known, 2)
        return {row["key"] for df in (pairs, suffix_tree.count_sequences(documents, pairs, 3))
                for row in df.select("key").collect()}

    found = candidates(small)
    assert len(found) > 50 and found <= candidates(large)


def test_contexts_predict_held_out_texts_better(spark, sf001):
    score, base = suffix_tree.score_texts(read(spark, sf001, "documents"), fold("doc_id", 7) == 2) \
        .where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert score > 0.9 * base


def test_languages_of_held_out_documents(spark, sf001):
    documents = read(spark, sf001, "documents")
    held_out = fold("doc_id", 4) == 2
    found = language.identify_languages(documents, language.learn_languages(
        documents.where(~held_out)), held_out).join(documents, "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() > 0.99 * found.count()


def test_character_model_adds_up_to_one():
    grams, counts = language.count_grams(pa.array(["abba baab", "ab", "cab", None, "1"]))
    model = language.KneserNey(grams, counts)
    letters = [language.EDGE, *map(ord, "abc"), ord("z")]
    for before in ("\1\1\1", "\1ab", "abb", "zzz", "\1za"):
        start = sum(ord(x) << 16 * (3 - i) for i, x in enumerate(before))
        assert model.probabilities(np.array([start + x for x in letters], np.uint64)).sum() \
            == pytest.approx(1)


def test_compression_separates_held_out_labels(spark, sf001):
    scores = compression_quality.document_compression_quality(spark, sf001)
    known = scores.where("held_out").join(read(spark, sf001, "labels"), "doc_id")
    good, bad = (known.where(f"quality = {side}").selectExpr("avg(predicted)").first()[0]
                 for side in (1, 0))
    assert good > 0.95 and bad < 0.3


def test_repeated_passages_match_brute_force(documents):
    rows = [(i, words(text)) for i, text in documents.select("doc_id", "text").collect()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, found in rows:
        gone = {i + j for i in range(len(found) - 34) for j in range(35)
                if seen[tuple(found[i:i + 35])] > 1}
        expected[doc_id, len(found), len(gone),
                 " ".join(w for i, w in enumerate(found) if i not in gone)] += 1
    got = repeated_passages.without_repeated_passages(documents, cells=16)
    assert Counter(tuple(row) for row in got.collect()) == expected


def test_earlier_copies_match_brute_force(documents):
    rows = [(i, (text or "").encode()) for i, text in documents.select("doc_id", "text").collect()]
    first = {}
    for doc_id, data in rows:
        place = math.inf if doc_id is None else doc_id
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(place, first.get(data[i:i + 50], math.inf))
    expected = Counter()
    for doc_id, data in rows:
        place = math.inf if doc_id is None else doc_id
        gone = {i + j for i in range(len(data) - 49) if first[data[i:i + 50]] < place
                for j in range(50)}
        expected[doc_id, len(data), len(gone), sum(i - 1 not in gone for i in gone),
                 bytes(x for i, x in enumerate(data) if i not in gone)] += 1
    got = earlier_copies.without_earlier_copies(documents, cells=16)
    assert Counter((*row[:4], bytes(row[4])) for row in got.collect()) == expected


@pytest.fixture(scope="module")
def definition():
    return packing.tokenizer_definition(os.environ["TOKENIZER_DIR"])


def test_packing_is_gapless_near_the_bound_and_gives_the_texts_back(documents, definition):
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.token_pieces(documents, definition, capacity=256, with_ids=True)
    rows = packing.pack_pieces(pieces, 256).collect()
    texts = Counter()
    for doc_id in range(14):
        parts = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        texts[doc_id, tuple(x for r in parts for x in r["ids"])] += 1
    assert texts == Counter(
        (i, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)) for i, text in
        documents.where("doc_id < 14").select("doc_id", "text").collect())
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)
    end = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == end[row["sequence_id"]]
        end[row["sequence_id"]] += row["length"]
    assert max(end.values()) <= 256 and len(end) <= -(-sum(end.values()) // 256) + 1


def test_packed_sequences_hold_the_token_ids_of_every_piece(documents, definition):
    rows = packing.pack_documents(documents, definition, capacity=256).collect()
    pieces = packing.token_pieces(documents, definition, capacity=256, with_ids=True).collect()
    assert Counter((r["doc_id"], r["piece"], tuple(r["ids"])) for r in rows) == Counter(
        (r["doc_id"], r["piece"], tuple(r["ids"])) for r in pieces)
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == len(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]] += row["ids"]
    assert max(map(len, sequences.values())) <= 256


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 50), min_size=1, max_size=60), seed=st.integers(0, 9))
def test_evolved_packings_hold_every_piece(lengths, seed):
    lengths = np.array(lengths)
    best = packing.evolve(lengths, [], 50, 5, 4, seed)[0]
    fill = np.bincount(best, lengths)
    assert (best >= 0).all() and fill.max() <= 50 and (fill > 0).all()


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n'sAé.<|>"))))
def test_word_by_word_ids_equal_those_of_the_whole_text(definition, text):
    encoder = WordTokenizer(definition)
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole


def test_operators_take_empty_tables_and_extra_columns(no_documents, with_extra_columns, definition):
    never = F.lit(False)
    jobs = {
        "score": lambda docs: suffix_tree.score_texts(docs, never),
        "language": lambda docs: language.identify_languages(
            docs, language.learn_languages(docs), never),
        "compression": lambda docs: compression_quality.score_documents(docs, None, never),
        "passages": lambda docs: repeated_passages.without_repeated_passages(docs, cells=16),
        "copies": lambda docs: earlier_copies.without_earlier_copies(docs, cells=16),
        "packing": lambda docs: packing.pack_documents(docs, definition),
    }
    for name, job in jobs.items():
        assert job(no_documents).count() == 0, name
        assert job(with_extra_columns).count() >= with_extra_columns.count(), name
