"""Conversation repair against trying every sequence of edits, for turns made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from slopewatch.llm import conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, place string"


def cheapest(turns):
    """By a table over prefixes: the cheapest letters, ties the first in order, and what is left of (role, text, fault) rows."""
    best = {"": (0, "", ())}  # by the initial of the last role

    def better(table, last, new):
        if last not in table or new[:2] < table[last][:2]:
            table[last] = new

    def with_inserts(table):
        for _ in range(3):
            for last, (cost, letters, rows) in list(table.items()):
                role = "assistant" if last == "u" else "user"
                better(table, role[0], (cost + 3, letters + "I", (*rows, f"{role}:")))
        return table

    for role, text, fault in turns:
        after = {}
        for last, (cost, letters, rows) in with_inserts(best).items():
            better(after, last, (cost + 4, letters + "D", rows))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 * (fault == "truncated")
            needed = "assistant" if last == "u" else "user"
            if role[0] == needed[0] or (role[0] == "s" and last == ""):
                better(after, role[0], (cost + extra, letters + "K", (*rows, f"{role}:{text}")))
            if role[0] != needed[0]:
                better(after, needed[0], (cost + 3 + extra, letters + "R", (*rows, f"{needed}:{text}")))
        best = after
    cost, letters, rows = min(v for k, v in with_inserts(best).items() if k in ("", "a"))
    return cost, letters, hashlib.sha256("\n".join(rows).encode()).hexdigest()


def expected(rows):
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn is not None, turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in by_conv.items():
        counts, seen, marked, last = Counter(), set(), [], None
        for placed, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] or 0, t[2], hashlib.sha256(f"{len(t[2])}:{t[2]}:{t[3]}".encode()).hexdigest())):
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
            seen.add((role, text))
            counts[fault] += 1
            counts["illegal"] += last is not None and last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
            marked.append((role or " ", text, fault))
        numbers = [t for _, t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        yield conv, gaps, *[counts[c] for c in ("blank", "duplicate", "truncated", "illegal")], *cheapest(marked)


def made_up(rng, conv, n):
    """Invented chat turns with every kind of fault."""
    texts = ["Is it steep?", "It is.", "cut of", "", None, " \t\n", "Dig here!", "ü . \n", "a", "x" * 5000]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool", ""]
    return [(conv, rng.choice([i, i, i, i + 3, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.", "clash") for i in range(n)]


@pytest.mark.parametrize("ranges", [1, 7])
def test_equals_the_plain_version(spark, ranges):
    rng = random.Random(ranges)
    rows = [r for conv in range(150) for r in made_up(rng, conv, rng.randint(1, 9))]
    # One conversation holds a third of all turns, so it crosses several ranges and blocks.
    rows += made_up(rng, 500, 700) + made_up(rng, None, 5)
    rows += [r for r in rows[:40] for _ in range(2)]
    df = spark.createDataFrame(rows, TURNS).repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        repaired = conversations.repair_conversations(df)
        got = sorted(map(tuple, conversations.summarize_repairs(repaired).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert got == sorted(expected(rows), key=str)
    assert repaired.where("edit != 'I'").count() == len(rows)
    assert repaired.select("part").distinct().count() == ranges


def test_sound_conversation_is_left_alone(spark):
    rows = [(1, 0, "system", "Be brief.", ""), (1, 1, "user", "Why?", ""), (1, 2, "assistant", "Rain.", "")]
    repaired = conversations.repair_conversations(spark.createDataFrame(rows, TURNS)).orderBy("place").collect()
    assert [(r.turn, r.role, r.text, r.edit, r.cost, r.fault) for r in repaired] == [(t, r, x, "K", 0, None) for _, t, r, x, _ in rows]


def test_empty_table(spark):
    repaired = conversations.repair_conversations(spark.createDataFrame([], TURNS))
    assert conversations.summarize_repairs(repaired).collect() == []
