"""Token counts, token alignments and vector codes against plain versions over small made-up rows."""

import hashlib
import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import alignment, token_counts, vector_codes
from tidemark.llm.arrays import Texts
from tidemark.llm.packing import tokenizer_definition

BYTE_BPE = "byte_bpe_50k.json"
#: Strings that meet at the odd places of both tokenizers: white space, quotes, marks, special tokens.
SCRAPS = ["a", "the", "ing", "'", "s", "ll", " ", " ", "  ", "   ", "\n", "\t", "\r", "\x1c", "\0",
          "\x85", "\xa0", "　", "᠎", "​", "é", "É", "中", "，", "“", "”", "1", "23", "٣",
          ".", ",", "-", "_", "▁", "😀", "́", "<|endoftext|>", "<|endof", "text|>", "<s>", "</s>",
          "<0x41>", "<unk>"]


def scraps(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SCRAPS, k=draw.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition(name=BYTE_BPE)


def test_parts_have_the_tokens_of_the_whole_text(definition):
    texts = scraps(20_000, 1)
    counter = token_counts.PretokenCounter(definition, memory=5_000)
    parts = counter.parts(Texts.of(pa.array(texts)))
    sums = np.append(0, np.cumsum(counter.count(parts, np.arange(len(parts.start)))))
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert np.diff(sums[parts.first]).tolist() == [len(x.ids) for x in whole]


def test_token_counts(spark, documents, no_documents, with_extra_columns, definition):
    whole = Tokenizer.from_str(definition)
    rows = [(r["doc_id"], r["text"] or "") for r in documents.collect()]
    tokens = [len(whole.encode(text, add_special_tokens=False).ids) for _, text in rows]
    expected = Counter((i, len(text.encode()), n, n > 100) for (i, text), n in zip(rows, tokens))
    for table in (documents, with_extra_columns, documents.repartition(5)):
        found = token_counts.count_tokens(table, definition, limit=100)
        assert Counter(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(no_documents, definition).count() == 0


def test_frequent_counts_keep_the_commonest_of_a_slot():
    same_slot = np.array([5, 6, 1 << 60], dtype=np.uint64)
    table = token_counts.FrequentCounts(same_slot, np.array([2, 3, 4]), np.array([9, 8, 1]))
    assert table.find(same_slot).tolist() == [2, 0, 4]


def plain_alignments(rows, definition, model):
    """Encode and align every whole text and list all its links."""
    tokens = alignment.WordTokens(definition, model)
    found, counts = [], Counter()
    for doc_id, text in rows:
        record = (0, 0, 0, [], "")
        if text:
            a = tokens.first.encode(" " + text, add_special_tokens=False).ids
            b = tokens.second.encode(text)
            sides = [[tokens.first_bytes[i] for i in a], [tokens.second_bytes[i] for i in b]]
            if all(b"".join(side) == (" " + text).encode() for side in sides):
                ends = [np.cumsum([len(x) for x in side]).tolist() for side in sides]
                cuts = sorted(set(ends[0]) & set(ends[1]))
                groups = [defaultdict(list), defaultdict(list)]
                for side, ids in enumerate((a, b)):
                    for end, token in zip(ends[side], ids):
                        groups[side][bisect_left(cuts, end)].append(token)
                links = [(x, y) for i in range(len(cuts)) for x in groups[0][i] for y in groups[1][i]]
                shown = ";".join("|".join(",".join(map(str, side[i])) for side in groups)
                                 for i in range(len(cuts)))
                record = (len(a), len(b), len(cuts), links, hashlib.sha256(shown.encode()).hexdigest())
        found.append((doc_id, *record))
        counts.update(set(record[3]))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return Counter((i, a, b, groups, len(links), sum(counts[x] == highest[x[0]] for x in links),
                    sum(counts[x] for x in links), shown) for i, a, b, groups, links, shown in found)


def test_alignments(spark, documents, no_documents, with_extra_columns, definition):
    model = alignment.piece_model()
    odd = spark.createDataFrame([(1000 + i // 2, text) for i, text in enumerate(scraps(800, 2))],
                                "doc_id long, text string")
    for table in (documents, with_extra_columns, odd):
        rows = [(r["doc_id"], r["text"]) for r in table.select("doc_id", "text").collect()]
        found = alignment.align_tokenizers(table, definition, model)
        assert Counter(map(tuple, found.collect())) == plain_alignments(rows, definition, model)
    assert alignment.align_tokenizers(no_documents, definition, model).count() == 0


def test_links_of_rare_pairs_are_joined(documents, definition):
    model = alignment.piece_model()
    aligned = alignment.align_texts(documents, definition, model)
    counts = alignment.count_pairs(aligned)
    scores = [Counter(map(tuple, alignment.score_links(aligned, counts, share).collect()))
              for share in (0.0, 1e-3, 1.1)]
    assert scores[0] == scores[1] == scores[2]


def plain_codes(rows, parts, entries, rounds, scale):
    """Codebooks and codes with Python's unbounded integers; vectors are tuples of equal length."""
    width = len(rows[0][1]) // parts
    whole = [[math.floor(scale * x) for x in vector] for _, vector in rows]
    cut = [[vector[p * width:(p + 1) * width] for vector in whole] for p in range(parts)]
    books = [[list(x) for x in part[:entries]] for part in cut]

    def nearest(book, x):
        distance = [sum((a - b) ** 2 for a, b in zip(x, entry)) for entry in book]
        return distance.index(min(distance)), min(distance)

    for _ in range(rounds):
        for book, part in zip(books, cut):
            groups = defaultdict(list)
            for x in part:
                groups[nearest(book, x)[0]].append(x)
            for entry, members in groups.items():
                book[entry] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(book, x) for x in part] for book, part in zip(books, cut)]
    codes = [("".join(f"{part[i][0]:02x}" for part in found), sum(part[i][1] for part in found))
             for i in range(len(rows))]
    numbers = [x for book in books for entry in book for x in entry]
    return codes, hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize("size", [1.0, 1e6, 1e12, 3e38])
def test_codes_are_exact_for_components_of_any_size(spark, size):
    random = np.random.default_rng(7)
    vectors = (random.normal(size=(150, 8)) * size / 8).astype(np.float32).astype(float)
    vectors[40:50] = vectors[3]
    rows = [(1000 - i, vector.tolist(), i % 3) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found, books = vector_codes.compress_vectors(table.repartition(4), parts=4, entries=6)
    ordered = sorted((r[0], r[1]) for r in rows)
    codes, checksum = plain_codes(ordered, 4, 6, 2, vector_codes.SCALE)
    assert books.sha256() == checksum
    got = {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()}
    assert got == {vec_id: (code, error if error < 1 << 63 else None)
                   for (vec_id, _), (code, error) in zip(ordered, codes)}


def test_unusable_short_and_repeated_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.25, 1.0], "x"), (2, None, "x"), (3, [0.5, None, 1.0], None),
            (4, [nan, 0.0, 0.0], "x"), (5, [0.0, -inf, 0.0], "x"), (6, [0.5], None), (7, [], "y"),
            (1, [0.5, 0.25, 1.0], "x"), (None, [1.0, 1.0, 1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    found, _ = vector_codes.compress_vectors(table.selectExpr("*", "1 code", "2 vector"), parts=2)
    assert Counter(r["vec_id"] for r in found.collect()) == {1: 2, 6: 1, 7: 1, None: 1}
    assert found.agg({"error": "sum"}).first()[0] == 0
    found, books = vector_codes.compress_vectors(table.where("vec_id = 2"))
    assert found.count() == 0 and books is None
