"""Small corpora that the tests build; all their texts are invented."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Invented texts: null, empty, blank, one word, non-Latin, repeated, nearly equal and very long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    plain = [" ".join(rng.choices(words, k=n)) for n in (30, 120, 121, 400, 4000)]
    near = plain[1].split()
    near[60] = "changed"
    passage = " ".join(rng.choices(words, k=110))
    shared = [f"{rng.random()} {passage} {rng.random()}", f"{rng.random()} other {passage}", f"{passage} {passage}"]
    return [None, "", " \n ", "One", "Two words", "漢字 and é́ 🙂!  It's 12３", *plain, plain[1], " ".join(near), plain[3], *shared]


@pytest.fixture()
def docs(spark, odd_texts):
    """The texts as a table, with further columns whose names the operators use themselves."""
    rows = [(i * 3, t, "x", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, size long")
