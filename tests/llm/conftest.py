"""Small made-up documents with odd rows, shared by the operator tests."""

import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba do ki lu me no pa ri su ta ve zo".split()


def prose(seed: int, words: int) -> str:
    """Invented words in sentences and lines; the same seed gives the same text."""
    draw = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(draw.choices(SYLLABLES, k=draw.randint(1, 3)))
        out.append(word.capitalize() + ("." if i % 9 == 8 else ""))
        out.append("\n" if i % 25 == 24 else " ")
    return "".join(out).strip()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Null, empty, blank, short, accented, long, equal and overlapping texts."""
    shared = prose(1, 60)
    return [None, "", " \n\t ", "one", "É à 中文 ß", shared, shared, prose(2, 80),
            prose(3, 30) + " " + shared, shared + "\n" + prose(4, 30), "la " * 120,
            prose(5, 3000), prose(5, 3000) + " end", shared.upper()]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with ids out of order, two rows without an id, and two that share id 100."""
    rows = [((i * 5) % len(texts), text, "en" if i % 3 else None, "site" if i % 4 else None,
             len(text or "")) for i, text in enumerate(texts)]
    rows += [(None, prose(8, 70), None, None, None), (None, prose(8, 70), "en", "site", None),
             (100, prose(9, 70), "en", "site", 0), (100, prose(1, 60) + " more", "en", "site", 0)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def with_extra_columns(documents):
    """Columns named like those that operators use themselves."""
    names = ["row_key", "owner", "tag", "row", "page", "site_key", "kept", "item_id", "fingerprint"]
    return documents.selectExpr("*", *(f"doc_id as {name}" for name in names))
