"""Rows for the corpus operators, built by the tests themselves."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def docs(spark):
    """A function from (id, text) pairs to a documents table."""

    def build(rows, partitions: int = 3):
        full = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, DOCS).repartition(partitions)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, one letter, no letter, repeated, long, not ASCII."""
    rng = random.Random(5)
    words = ["river", "stone", "über", "señal", "élan", "the", "of", "slope", "gauge", "雨量", "😀"]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 60))) for _ in range(30)]
    long = " ".join(rng.choice(words) for _ in range(60_000))
    return [None, "", " \n\t ", "a", "1234 !!", "<|endoftext|> x", "tail ", "tail", *prose, prose[0], prose[0], long]
