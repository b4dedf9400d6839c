"""Dropping copies where ids repeat: no text may go with its id, and no row may stay twice."""

from __future__ import annotations

import pytest

from slopewatch.llm import exact_dedup, simhash

LONG = " ".join(f"w{i}" for i in range(400))


@pytest.mark.parametrize(
    ("rows", "exact", "near"),
    [
        ([(1, "same"), (2, "same"), (1, "other")], {(2, "same"), (1, "other")}, {(1, "same"), (1, "other")}),
        ([(1, "a b"), (1, "a b"), (2, "c d")], {(1, "a b"), (2, "c d")}, {(1, "a b"), (2, "c d")}),
        ([(1, "a b"), (2, "a b")] * 2, {(2, "a b")}, {(1, "a b")}),
        ([(1, None), (1, ""), (3, " x ")], None, {(3, " x ")}),
        ([(7, LONG), (7, LONG + " end"), (8, LONG)], {(7, LONG + " end"), (8, LONG)}, None),
    ],
)
def test_repeated_ids(docs, rows, exact, near):
    table = docs(rows).selectExpr("*", "'clash' text_sha256", "'clash' fingerprint")
    for drop, expected in ((exact_dedup.drop_exact_duplicates, exact), (simhash.drop_near_duplicates, near)):
        left = drop(table)
        assert left.columns == table.columns
        got = [(r.doc_id, r.text) for r in left.collect()]
        assert len(got) == len(set(got))
        if expected is None:  # which of two equal rows stays is open
            assert len(got) == (2 if drop is exact_dedup.drop_exact_duplicates else 1)
        else:
            assert {g for g in got if g[1]} == expected
