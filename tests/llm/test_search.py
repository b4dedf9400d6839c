"""Ranked search against a plain version that scores every document for every search."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from slopewatch.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, searches, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    for name, text in searches:
        scored = []
        for i, c in counted:
            m = 100 - 50 + (50 * c.total() * n_docs) // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text))
                if c[t]
            )
            if score > 0:
                scored.append((-score, i is not None, i, score))
        for rank, (_, _, i, score) in enumerate(sorted(scored)[:k], 1):
            yield name, rank, i, score


@pytest.mark.parametrize(("k", "at_once"), [(50, 1 << 20), (3, 1 << 20), (5, 60)])
def test_equals_scoring_everything(spark, docs, odd_texts, monkeypatch, k, at_once):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", at_once)
    rng = random.Random(k)
    words = [f"w{i}" for i in range(60)] + ["Über", "雨量", "a1", "THE"]
    prose = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(1, 50))) for _ in range(300)]
    rows = list(enumerate(prose + prose[:20] + odd_texts)) + [(None, prose[5])]  # copies, and one row without an id
    asked = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)] + [(90, None), (91, "!?"), (92, "nowhere"), (93, "W1-w1, the")]
    searches = spark.createDataFrame(asked, "item_id int, text string").selectExpr("*", "'clash' score", "1 doc_id")
    table = docs(rows).selectExpr("*", "'clash' item_id", "0 rank")
    found = search.rank_documents(table, searches, k=k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows, asked, k), key=str)


def test_accumulators_stop_but_keep_the_best():
    """Blocks of one task: the carried scores limit later blocks and never change the outcome."""
    import numpy as np

    rng = np.random.default_rng(0)
    lengths = rng.integers(5, 50, 3000)
    weights = np.array([9000, 4000, 800, 60, 3])
    held = [np.flatnonzero(rng.random(3000) < share) for share in (0.004, 0.03, 0.3, 0.7, 0.99)]
    text, term = np.concatenate(held), np.repeat(np.arange(5), [len(h) for h in held])
    times = rng.integers(1, 4, len(text))

    def best(size):
        found = search.Searches([np.arange(5)], weights, 3000, int(lengths.sum()), 10)
        for a in range(0, 3000, size):
            own = (text >= a) & (text < a + size)
            found.add(np.arange(a, min(a + size, 3000)), text[own] - a, term[own], times[own], lengths[a : a + size])
        return [x.tolist() for x in found.best[0]]

    assert best(3000) == best(100) == best(1)


def test_empty_tables(spark, docs):
    searches = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    assert search.rank_documents(docs([]), searches).collect() == []
    assert search.rank_documents(docs([(1, "one")]), searches.where("false")).collect() == []
