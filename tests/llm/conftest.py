"""Made-up documents for the corpus operators: copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

from made_up import DOCUMENTS, sentence


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    shared, copied = sentence(rng, 60), sentence(rng, 120)
    texts: list[str | None] = [None, "", " ", "one", "\n\t", "###", "é 日本 x", "Ends.\n"]
    texts += [copied] * 4 + [copied + " tail", "head  " + copied, copied.upper()]
    texts += [sentence(rng, rng.randrange(1, 90)) + "\n" + shared + "\r\n" + sentence(rng, rng.randrange(50)) for _ in range(12)]
    texts += [shared + " " + shared, "a " * 300, "ab" * 400, sentence(rng, 20000, 10**6) + " " + shared]
    texts += [sentence(rng, rng.randrange(200)) for _ in range(15)]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i * 7 % 1009, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
