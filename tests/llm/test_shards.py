"""Shards: near equal bytes, whole, in key order, whatever the keys look like."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopewatch.llm import shards
from slopewatch.llm.shards import shard_rows


@pytest.mark.parametrize("kind", ["even", "clustered", "one key"])
@pytest.mark.parametrize("piece_bytes", [1 << 27, 1500])
def test_shards_are_even_and_in_order(docs, kind, piece_bytes):
    rng = random.Random(kind)
    ids = {
        "even": rng.sample(range(10**6), 1200),
        "clustered": [2 ** rng.randrange(62) + rng.randrange(-50, 50) for _ in range(1200)],
        "one key": [7] * 600 + list(range(600)),
    }[kind]
    rows = [(i, f"{n} " + "x" * rng.randrange(100)) for n, i in enumerate(ids)]
    df = docs(rows).withColumn("shard", F.lit("clash")).withColumn("size", F.length("text"))
    got = shard_rows(df, 5, F.col("size"), piece_bytes=piece_bytes).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted(rows)
    by_shard = {s: sorted((r for r in got if r.shard == s), key=lambda r: r.slot) for s in range(5)}
    total = sum(r.size for r in got)
    last = None
    for members in by_shard.values():
        assert [r.slot for r in members] == list(range(len(members)))
        assert abs(sum(r.size for r in members) - total / 5) <= 250
        ordered = [r.doc_id for r in members]
        assert ordered == sorted(ordered) and (last is None or last <= ordered[0])
        last = ordered[-1]


def test_null_keys_empty_texts_and_tables(docs):
    few = shard_rows(docs([(None, "a"), (3, None), (3, "")]), 4, F.lit(8)).collect()
    assert len(few) == 3 and {r.slot for r in few} <= {0, 1}
    assert shard_rows(docs([]), 4, F.lit(8)).collect() == []


def test_search_for_many_boundaries(spark, monkeypatch):
    """A simulated histogram of 10^12 bytes in rows of ten, evenly over the keys."""
    first = 1 << 127
    rows = 10**11

    def before(_, places):
        n = np.array([min(rows, max(0, (p - first) >> 64)) for p in places])
        return n * 10, n

    monkeypatch.setattr(shards, "_histogram", before)
    table = spark.createDataFrame([(0, 0, 10**12 - 10), (rows - 1, 0, 10)], "key bigint, tie bigint, size bigint")
    began = time.process_time()
    places, n = shards.find_splitters(table, 30_000, 0.002)
    assert time.process_time() - began < 30
    assert len(places) == 29_999 and np.abs(np.diff(n) * 10 - 10**12 / 30_000).max() <= 0.005 * 10**12 / 30_000
