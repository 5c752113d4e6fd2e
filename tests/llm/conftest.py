"""Small tables for the corpus operators: every text below is made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, score double, lines string"


@pytest.fixture(scope="session")
def texts():
    """Documents by id: copies, near copies, shared lines, NULL, empty and odd texts, one long text."""
    rnd = random.Random(7)
    words = ["Stone", "river", "été", "lamp", "GREEN", "walks", "seven", "ñandú", "cloud", "paper", "quiet", "don't", "x1", "Σίσυφος"]
    line = lambda n: " ".join(rnd.choice(words) + rnd.choice(["", ".", ","]) for _ in range(n))
    rows = {i: "\n".join(line(rnd.randint(1, 14)) for _ in range(rnd.randint(1, 12))) for i in range(40)}
    shared = [line(n) for n in (12, 4, 3, 5, 11)]
    for i in range(40, 60):
        rows[i] = "\n".join([line(3), *shared[i % 3:], line(6)])
    for i in range(60, 70):
        rows[i] = rows[5]
    rows[70] = rows[6] + " end"
    rows |= {71: None, 72: "", 73: "\n\n \n", 74: "one", 75: "one two", 76: line(20_000), 77: "\t".join(["same"] * 50), 78: "\n".join(["again and again the very same line is written down here"] * 5)}
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The same as a table, with extra columns named like those of some results."""
    return spark.createDataFrame([(i, t, 0.5, "extra") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
