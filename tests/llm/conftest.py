"""A small invented corpus with odd rows, for all text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row int, copies string"


def invented(seed: int = 5, count: int = 260) -> list[tuple]:
    """Rows made up for these tests: random words, copies, edits, shared lines and passages, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéñßXY") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))
    passage, texts = prose(45), []
    for i in range(count):
        text = prose(rng.choice([1, 3, 12, 40, 150]))
        if i % 9 == 0:
            text = f"{text}\n  Shared NOTICE {i % 2}\t\n{text[:20]}"
        if i % 7 == 0:
            text = f"{prose(8)} {passage} {prose(5)}"
        if i % 11 == 0 and texts:
            text = rng.choice(texts) or ""
            text = text.upper() if i % 2 else text
        if i % 13 == 0 and texts:
            text = (rng.choice(texts) or "x") + " end"
        texts.append(text)
    texts += [None, None, "", "", " ", "\n\n", "\t a\x0b\x0cb \r\n", "a b " * 60, "word " * 3000, "x" * 5000, "<|endoftext|> it's 12.5 K 中文 é ΣΑΣ.  nb", "Å"]
    ids = rng.sample(range(-50, 5000), len(texts))
    sources = ["news", "web", None, "Ärzte", "empty"]
    return [(i, t, "en", "empty" if t in (None, "") else sources[i * i % 4], None if t is None else len(t), "clash", 1, None) for i, t in zip(ids, texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return invented()


@pytest.fixture(scope="session")
def corpus(spark, rows):
    """The corpus in several partitions, with further columns that operators use as names."""
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def nameless(spark):
    """Repeated rows, and rows without a doc_id or any other value."""
    row = (7, "one two three four five", None, None, None, None, None, None)
    return spark.createDataFrame([row, row, row, (None, "one two three four five", *[None] * 6), (None,) * 8, (None,) * 8], SCHEMA)
