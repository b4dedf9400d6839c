"""Exact and near duplicates against plain all-pairs versions on small tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from slopewatch.llm import exact_dedup, simhash
from slopewatch.llm.components import connected_components


def plain_fingerprint(text, k):
    words = [w for w in (text or "").encode().lower().replace(b"\x0b", b" ").split() if w]
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    low = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            m = min(low[a], low[b])
            moved |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_exact_duplicates_match_plain_grouping(docs, odd_texts):
    rows = [(7 * i % 101, t) for i, t in enumerate(odd_texts)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    got = exact_dedup.mark_exact_duplicates(docs(rows), salts=2).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        members = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size) == (max(members), len(members))
        assert r.kept == (r.doc_id == max(members))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(m) for m in groups.values())
    assert kept.columns == docs(rows).columns


def test_clashing_columns_and_empty_tables(spark, docs):
    clash = spark.createDataFrame(
        [(1, "a b", 9, 9, 9, 9), (2, "a b", 9, 9, 9, 9)], "doc_id int, text string, row_id int, salt int, kept int, fp int"
    )
    assert {r.keep_id for r in exact_dedup.mark_exact_duplicates(clash).collect()} == {2}
    assert {r.component_id for r in simhash.near_duplicate_groups(clash).collect()} == {1}
    assert exact_dedup.drop_exact_duplicates(clash).columns == clash.columns
    none = docs([])
    assert exact_dedup.mark_exact_duplicates(none).collect() == []
    assert simhash.near_duplicate_groups(none).collect() == []


def test_fingerprints_and_groups_match_all_pairs(docs, odd_texts):
    rng = random.Random(3)
    rows = [(1000 - i, t) for i, t in enumerate(odd_texts)]
    base = odd_texts[-1].split()[:400]
    for i in range(40):  # near copies, each edited a little further than the one before
        base[rng.randrange(400)] = f"edit{i}"
        rows.append((i + 3, " ".join(base)))
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs(rows), block_rows=5).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(prints, linked)


@pytest.mark.parametrize("distance, segments", [(0, 2), (1, 2), (2, 2), (3, 2), (4, 2), (4, 3), (5, 2), (5, 3), (7, 4)])
def test_near_links_lose_no_pair(spark, distance, segments):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(3):
            for b in rng.sample(range(64), rng.randint(0, distance + 1)):
                v ^= 1 << b
            values.add(v)
    prints = dict(enumerate(values))
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in prints.items()]
    found = simhash.near_links(spark.createDataFrame(signed, "fp bigint, node bigint"), distance, block_rows=8, segments=segments)
    low = {i: i for i in prints} | {r.node: r.component for r in connected_components(found).collect()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance]
    assert low == smallest_reachable(prints, linked)


def test_large_tables_get_wider_segments():
    assert [simhash.segment_count(n, 4) for n in (0, 10**7, 10**10)] == [3, 3, 2]
    assert simhash.segment_count(10**12, 0) == 2


def test_components_of_a_long_chain(spark):
    ids = random.Random(1).sample(range(500), 500)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])) + [(900, 901), (901, 900), (7, 7)], "node bigint, other bigint")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in ids if i != 0} | {901: 900}
