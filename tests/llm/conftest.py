"""Small documents with odd rows; all texts, keys and names are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, dropped string, row string"


def invented_texts() -> list[str | None]:
    """Prose of invented words, with copies, near copies, shared lines and odd texts."""
    pick = random.Random(5)
    words = ["".join(pick.choices(["ka", "lo", "mi", "ren", "tu", "vé", "sa"], k=pick.randint(1, 4))) for _ in range(400)]
    lines = [" ".join(pick.choices(words, k=pick.randint(6, 14))) for _ in range(60)]
    texts: list[str | None] = ["\n".join(pick.choices(lines, k=12)) for _ in range(12)]
    texts += [" ".join(pick.choices(words, k=120)) for _ in range(6)]
    texts += [texts[0], texts[0], texts[13], texts[13].replace(" ", "  ", 3), texts[14] + " more", texts[15].upper()]
    changed = texts[16].split()
    for at in (20, 60, 90):
        texts.append(" ".join(changed[:at] + ["other"] + changed[at + 1:]))
    return texts + [None, "", " \t\n", "one", "one two", "one two", "x" * 300, "ab " * 3000, "é😀\x00 ▁ a\r\n\n b",
                    "a  b   c    ", "#$% && || **", lines[0]]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return {i * 3: text for i, text in enumerate(invented_texts())}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Each document once, with null fields and columns whose names the operators use too."""
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 4 == 0 else f"s{i % 4}", None, "own", "own", "own")
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def doubled(docs):
    """Every row twice, and one without an id."""
    return docs.union(docs).union(docs.sparkSession.createDataFrame(
        [(None, "a text that has no id", None, None, None, None, None, None)], SCHEMA))
