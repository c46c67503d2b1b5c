"""Synthetic text generators and helpers for the corpus tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi nu pe ra si to vu ze bré dä gño fi hu".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, a very long text, special characters, and duplicate texts, ids and rows."""
    return [
        (7, random_text(1, 80)),
        (3, random_text(1, 80)),
        (4, random_text(2, 70)),
        (4, random_text(2, 70)),
        (4, random_text(3, 30)),
        (None, random_text(4, 30)),
        (None, None),
        (5, None),
        (6, ""),
        (8, " \t\n "),
        (9, "One"),
        (-2, "Two  WORDS É \n\n  漢字 🙂 it's\r\n<s> <0x41> <|endoftext|>\x00 "),
        (2**40, random_text(5, 70_000)),
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
