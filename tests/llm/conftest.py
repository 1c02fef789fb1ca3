"""Small documents made up for the tests, with the cases that real corpora hold."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))


def _documents() -> dict[int, str | None]:
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcdeiorstn", k=rnd.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    passage, base = text(60), text(120).split()
    docs: dict[int, str | None] = {i: f"{text(40)}\n{text(30)}\n{text(25)}" for i in range(20)}
    for i in range(20, 50):                       # near copies, each with a few words changed
        words = list(base)
        for at in rnd.sample(range(120), i % 4):
            words[at] = rnd.choice(vocabulary)
        docs[i] = " ".join(words)
    for i in range(50, 60):                       # a shared passage amid text of their own
        docs[i] = f"{text(30)} {passage} {text(30)}"
    docs[60], docs[61], docs[62] = None, "", " \t\n\v\f\r "
    docs[63], docs[64], docs[65] = "one two three", "one  two\tthree", "one two three four"
    docs[66] = text(30_000)                       # very long
    docs[67] = docs[66] + " end"
    docs[68] = "  café   naïve x 🙂🙃 <|endoftext|> ▁ <s> \r\n\r\nend \x00 "
    docs[69] = "a b c " * 40
    docs[70] = "x" * 5000 + "    " + " " * 30 + "y"
    docs[71], docs[72] = docs[3], "\n" + (docs[3] or "") + "\n"
    return docs


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return _documents()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents, with extra columns whose names operators use for themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, size int, doc string").repartition(4).cache()


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("false")
