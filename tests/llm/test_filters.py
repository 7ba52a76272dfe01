"""Quality rules, site lines, contamination and near duplicates against direct computations."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import SCHEMA, prose, words
from tidemark.llm import contamination, quality_rules, simhash, site_lines
from tidemark.llm.tables import read


def by_text(df, column):
    return {(row["doc_id"], row["text"]): row[column] for row in df.collect()}


def test_rule_statistics_match_a_direct_count(documents):
    got = Counter(tuple(row)[:6] for row in quality_rules.measure_documents(documents, None).collect())
    expected = Counter()
    for doc_id, text in documents.select("doc_id", "text").collect():
        found = words(text)
        triples = Counter(zip(found, found[1:], found[2:]))
        covered = {i + j for i in range(len(found) - 2) for j in range(3)
                   if triples[tuple(found[i:i + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected[doc_id, len(found), sum(map(len, found)), sum(map((text or "").count, "#*$%&|<>")),
                 len(lines) - len(set(lines)), len(covered)] += 1
    assert got == expected


def test_line_field_finds_the_best_labelling():
    random = np.random.default_rng(1)
    field = quality_rules.LineField(random.normal(size=3), random.normal(size=(2, 2)))
    first = np.array([0, 4, 4, 5, 11])
    lines = quality_rules.Lines(random.normal(size=(11, 3)), np.ones(11), first, np.zeros(4))
    got = quality_rules.label_lines(field, lines)
    gain = lines.features @ field.weights
    for low, high in zip(first[:-1], first[1:]):
        def total(labels):
            return (sum(gain[low + i] for i, label in enumerate(labels) if label)
                    + sum(field.moves[a, b] for a, b in zip(labels, labels[1:])))
        every = [[code >> i & 1 for i in range(high - low)] for code in range(1 << (high - low))]
        assert list(got[low:high]) == max(every, key=total)


def test_quality_rules_separate_labelled_documents(spark, sf001):
    documents, labels = read(spark, sf001, "documents"), read(spark, sf001, "labels")
    known = labels.where("quality is not null")
    field = quality_rules.learn_field(documents, known.where("doc_id % 2 = 0"))
    verdict = quality_rules.measure_documents(documents, field).join(known.where("doc_id % 2 = 1"),
                                                                     "doc_id")
    good, bad = (verdict.where(f"not base_failed and quality = {side}").selectExpr(
        "avg(int(kept))").first()[0] for side in (1, 0))
    assert good > 0.97 and bad < 0.3


def test_site_lines_match_a_direct_count(spark):
    rows = [(i, f"menu\nown line {i}\n\n{'rare' if i < 3 else 'other'}", "en",
             None if i % 2 else "a", 0) for i in range(60)] + [(60, None, "en", "a", 0)]
    got = {row["page"]["doc_id"]: row["site_lines"] for row in site_lines.drop_boilerplate(
        spark.createDataFrame(rows, SCHEMA), ratio=0.5, min_pages=5).collect()}
    pages, found = defaultdict(int), Counter()
    for _, text, _, site, _ in rows:
        pages[site] += 1
        found.update((site, line) for line in set((text or "").split("\n")) if line)
    for doc_id, text, _, site, _ in rows:
        kept = None if text is None else "\n".join(
            x for x in text.split("\n") if not x or found[site, x] <= max(4, 0.5 * pages[site]))
        assert got[doc_id]["text"] == kept
    assert got[5]["n_removed"] == 2 and got[60]["n_lines"] == 0


def test_site_lines_go_by_share_on_small_sites_too(spark):
    sites = {"single": (1, 1), "nine": (9, 9), "fifty": (50, 9), "hundred": (100, 5), "pair": (2, 2)}
    rows = [(i, f"menu\n{site} {i}" if i < repeats else f"{site} {i}", "en", site, 0)
            for site, (pages, repeats) in sites.items() for i in range(pages)]
    left = site_lines.without_boilerplate(spark.createDataFrame(rows, SCHEMA))
    kept = {row["source"] for row in left.where("text like '%menu%'").collect()}
    assert kept == {"single", "hundred"}
    assert left.count() == len(rows)


def test_contained_items_match_brute_force(spark, documents):
    inside = words(prose(5, 3000))
    items = [(0, " ".join(inside[100:140])), (1, " ".join(inside[2000:2020])), (2, prose(77, 40)),
             (3, " ".join(inside[500:530] + ["other"] * 3)), (4, "too short"), (5, None), (6, ""),
             (7, " ".join(inside[700:712] + words(prose(78, 12)))), (None, " ".join(inside[:30]))]
    table = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text):
        found = "".join(x if x.isalnum() else " " for x in (text or "").lower()).split()
        return set(zip(*(found[i:] for i in range(5))))

    expected = Counter(
        (doc_id, item_id) for doc_id, text in documents.select("doc_id", "text").collect()
        for item_id, item in items if shingles(item)
        and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item)))  # "too short" is in no text
    got = contamination.contained_items(documents, table)
    assert Counter(tuple(x) for x in got.select("doc_id", "item_id").collect()) == expected
    assert len(expected) == 8
    left = contamination.without_contaminated(documents, table)
    assert left.columns == documents.columns
    assert left.count() == documents.count() - len({doc for doc, _ in expected})


def test_short_items_and_items_of_any_script_are_found(spark):
    items = {1: "Tokyo", 2: "blue whale song", 3: "谁发明了印刷术和指南针", 4: "“Don’t panic” – it’s only a test, she said…",
             5: "?!", 6: "ใครเป็นคนเขียน", 7: "नमस्ते दुनिया"}
    texts = {10: "Hot tokyo nights", 11: "tokyoite", 12: "The blue whale: song of the sea", 13: "blue song whale",
             14: "问题是谁发明了印刷术和指南针？答案在下面", 15: "谁写了这本书",
             16: "Then: \"don't panic\" - it's only a test, she said.", 17: "?!", 18: "คำถามใครเป็นคนเขียนหนังสือ",
             19: "नमस्ते, दुनिया!", 20: "blue whale", 21: "song", 22: ""}
    got = contamination.contained_items(
        spark.createDataFrame([(i, text, None, None, 0) for i, text in texts.items()], SCHEMA),
        spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in got.collect()} == {
        (10, 1), (12, 2), (14, 3), (16, 4), (18, 6), (19, 7)}


def fingerprint(text):
    found = words("".join(x.lower() if x.isascii() else x for x in text or ""))
    pieces = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in pieces]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(documents):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in
            documents.select("doc_id", "text").collect()]
    group = [10 ** 9 if doc_id is None else doc_id for doc_id, _ in rows]
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            group[i] = min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 3)
    got = simhash.near_duplicate_groups(documents).select("doc_id", "fingerprint", "component_id")
    assert Counter((a, b % 2 ** 64, c) for a, b, c in got.collect()) == Counter(
        (doc_id, mark, None if low == 10 ** 9 else low) for (doc_id, mark), low in zip(rows, group))


def test_one_row_stays_of_rows_that_repeat_id_and_text(spark):
    rows = [(1, prose(1, 60), "en", "site", 0)] * 3 + [(None, prose(2, 60), "en", "site", 0)] * 2 \
        + [(2, prose(1, 60), "en", "site", 0)] * 2 + [(3, prose(3, 60), "en", "site", 0)]
    left = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert Counter(tuple(x) for x in left.collect()) == Counter(set(rows) - {rows[5]})


def test_crowded_shards_split_at_vantage_points_lose_no_link(spark):
    random = np.random.default_rng(3)
    base = random.integers(0, 2 ** 63, 300, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 63, (3, 300), dtype=np.uint64)
    marks = np.unique(np.concatenate((base, base ^ flips[0] ^ flips[1] ^ flips[2], base ^ flips[0])))
    table = spark.createDataFrame([(int(x),) for x in marks], "fingerprint long")
    links = simhash.fingerprint_links(table, shard_limit=1, task_rows=100).collect()
    root = {int(x): int(x) for x in marks}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 64
        root[find(a)] = find(b)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3
    for i, j in zip(*np.nonzero(near)):
        assert find(int(marks[i])) == find(int(marks[j]))
    assert len({find(int(x)) for x in marks}) == 300


def test_a_crowded_key_in_one_batch_leaves_links_of_other_keys(spark):
    random = np.random.default_rng(4)
    crowd, others = random.integers(0, 2 ** 47, (2, 400), dtype=np.uint64) << np.uint64(16)
    # These two share their lowest 16 bits alone; the last rows form a batch without the crowd.
    first = 0x123456789ABC0009
    second = first ^ (1 << 16 | 1 << 32 | 1 << 48)
    marks = [first, *(crowd | np.uint64(7)), *(others | np.arange(10, 410, dtype=np.uint64)), second]
    table = spark.createDataFrame([(int(x),) for x in marks], "fingerprint long")
    assert table.rdd.getNumPartitions() > 2
    links = simhash.fingerprint_links(table, shard_limit=50).collect()
    assert {first, second} in [set(link) for link in links]


def test_vantage_point_tree_finds_all_pairs():
    random = np.random.default_rng(5)
    points = random.integers(0, 2 ** 12, 900, dtype=np.uint64)
    pairs = [np.column_stack(x) for x in simhash.near_pairs(points, 3)]
    got = {(min(x), max(x)) for x in np.concatenate(pairs).tolist()}
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 3)
    assert got == {(i, j) for i, j in zip(a.tolist(), b.tolist()) if i < j}


FILTERS = {
    "rules": lambda docs, items: quality_rules.keep_documents(docs, None),
    "lines": lambda docs, items: site_lines.without_boilerplate(docs),
    "copies": lambda docs, items: simhash.without_near_duplicates(docs),
    "items": contamination.without_contaminated,
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns_and_take_empty_tables(spark, no_documents, with_extra_columns, name):
    items = spark.createDataFrame([(1, prose(2, 60))], "item_id long, text string")
    assert FILTERS[name](no_documents, items).count() == 0
    left = FILTERS[name](with_extra_columns, items.limit(0))
    assert left.columns == with_extra_columns.columns
    assert 0 < left.count() <= with_extra_columns.count()
