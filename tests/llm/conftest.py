"""Small documents for the corpus tests, with rows that are easy to get wrong."""

from __future__ import annotations

import random

import pytest

#: Names that the operators use inside; documents may have columns of the same names.
CLASHING = ["key", "score", "component", "words", "tile", "n", "label", "rank", "ids"]
COLUMNS = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)


def made_up_text(seed: int, words: int) -> str:
    """Words made up for the tests; different seeds share hardly any runs of words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Turns (doc_id, text) pairs into a table with further columns of clashing names."""

    def table(rows, partitions: int = 3):
        return spark.createDataFrame([(*row, *CLASHING) for row in rows], COLUMNS).repartition(partitions)

    return table


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, no words, repeats, no id, other scripts and one very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b "),
        (4, "one"),
        (4, "one"),
        (5, "One two  three's 45, six-seven!\nÄpfel und Œuvre x   y  "),
        (6, "<|endoftext|> a\x00b <|startoftext|>"),
        (None, "no id here"),
        (None, None),
        (7, "漢字 かな 🙂🙂 é ≠"),
        (8, made_up_text(8, 60_000)),
        (-3, "!!! ??? ..."),
    ]
