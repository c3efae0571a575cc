"""Made-up documents with the rows that real tables surprise jobs with."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def rows():
    """Invented for the tests: copies, shared passages, nulls, blanks, repeated rows and one very long text."""
    passage, base = " ".join(prose(1, 80)), prose(2, 200)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), passage, "x y " + passage + " z", " ".join(prose(3, 60) + prose(1, 80)[10:75]),
             None, "", " \n\t ", "one", "one", "Two words", " ".join(prose(4, 30_000)), "same line here\n" * 40, "é " * 30 + "ß",
             " ".join(base)]
    out = [(i, t, "en", "a" if i % 3 else None, len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[8], (None, "no id " + passage, None, "b", 0, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
