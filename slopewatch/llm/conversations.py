"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may begin with a system turn; then user and assistant
alternate, and the assistant has the last word. The cheapest edits that lead
there are found by deduction: an item states how far a conversation can be
repaired, which role came last and what that cost. A short item and an edit of
the next turn together prove a longer item. Items wait on an agenda and the
cheapest comes first, so the first one to reach the end is the best repair.

A conversation may hold any share of all turns. Turns are sorted into ranges of
about equal size, and where a conversation crosses from one range to the next,
the repairs of its parts are themselves deduced from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewatch.llm.staging import cut_lineage

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
START = "-"
# The initials of the roles that may follow each one.
FOLLOWERS = {START: "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = (START, "a")
# Turns are repaired in blocks of so many, and blocks are joined so many at a time.
BLOCK, JOINED = 256, 8

# What is found out about a turn, and about a conversation.
_FOUND = {"fault": pa.string(), "misplaced": pa.bool_(), "edit": pa.string(), "cost": pa.int64()}
_SUMMED = [
    *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()),
    ("repaired_sha256", pa.string()),
]

Edge = tuple[str, int, str, str]  # the last role after an edit, its cost, its letters and the last roles after each
Repair = tuple[str, int, str, str]


def _inserts(last: str) -> Iterator[Edge]:
    return ((role, INSERT_COST, INSERT, role) for role in FOLLOWERS[last] if role in ROLES)


def _edits(turn: str, last: str) -> Iterator[Edge]:
    """What can be done with a turn: its role's initial, in upper case if cut off, or D if it must go."""
    yield last, DELETE_COST, DELETE, last
    if turn == DELETE:
        return
    extra, own = TRUNCATED_COST * turn.isupper(), turn.lower()
    for role in FOLLOWERS[last]:
        if role == own:
            yield role, extra, KEEP, role
        elif role in ROLES:
            yield role, REROLE_COST + extra, REROLE, role


def lightest(length: int, edges: Callable[[int, str], Iterable[Edge]], first: str, goals: Iterable[str], insert: bool = False) -> Repair | None:
    """The cheapest way from the role ``first`` before part 0 to one of ``goals`` after the last part.

    Of equally cheap ones, the one whose letters come first. Adding a part never
    makes an item cheaper nor changes which of two is better, so an item that
    leaves the agenda is final.
    """
    agenda, final = [(0, "", 0, first, "")], set()
    while agenda:
        cost, letters, at, last, roles = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == length and last in goals:
            return last, cost, letters, roles
        steps = [(at + 1, edge) for edge in edges(at, last)] if at < length else []
        steps += [(at, edge) for edge in _inserts(last)] if insert else []
        for then, (role, more, letter, after) in steps:
            if (then, role) not in final:
                heappush(agenda, (cost + more, letters + letter, then, role, roles + after))
    return None


@lru_cache(1 << 16)
def _repair_block(turns: str, first: str, goals: tuple[str, ...]) -> Repair | None:
    return lightest(len(turns), lambda at, last: _edits(turns[at], last), first, goals, insert=True)


def all_repairs(turns: str) -> dict[str, list[Repair]]:
    """For every role before ``turns``, the best repair for every role that may be last after them."""
    blocks = [turns[a : a + BLOCK] for a in range(0, len(turns), BLOCK)] or [""]
    parts = [{p: [r for q in FOLLOWERS if (r := _repair_block(b, p, (q,)))] for p in FOLLOWERS} for b in blocks]
    while len(parts) > 1:
        runs = [parts[a : a + JOINED] for a in range(0, len(parts), JOINED)]
        parts = [
            {p: [r for q in FOLLOWERS if (r := lightest(len(run), lambda at, last: run[at][last], p, (q,)))] for p in FOLLOWERS}
            for run in runs
        ]
    return parts[0]


def repair(turns: str, first: str = START, goals: tuple[str, ...] = COMPLETE) -> Repair:
    """The last role, cost, letters and roles of the best repair of ``turns``."""
    if len(turns) <= BLOCK:
        return _repair_block(turns, first, goals)
    return min((r for r in all_repairs(turns)[first] if r[0] in goals), key=lambda r: r[1:3])


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a sorted part as tables that each hold whole conversations."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table["key"].to_numpy()
        if waiting and waiting[-1]["key"][-1].as_py() != keys[0]:
            yield pa.concat_tables(waiting)
            waiting = []
        start = int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])
        if start:
            yield pa.concat_tables([*waiting, table[:start]])
            waiting = []
        waiting.append(table[start:])
    if waiting:
        yield pa.concat_tables(waiting)


def _conversations(table: pa.Table) -> Iterator[tuple[int, int, str]]:
    """Where each conversation of a table starts and ends, and its turns as one letter each."""
    keys, copies = table["key"].to_numpy(), table["digest"].to_pylist()
    turns, codes = table["turn"].to_pylist(), table["code"].to_pylist()
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]).tolist()
    for a, b in zip(edges, edges[1:]):
        # Copies in one turn stand side by side; only the first of them can stay.
        again = (i > a and copies[i] is not None and copies[i] == copies[i - 1] and turns[i] == turns[i - 1] for i in range(a, b))
        yield a, b, "".join(DELETE if repeated else code for repeated, code in zip(again, codes[a:b]))


def _sorted_turns(rows: DataFrame) -> DataFrame:
    """The rows in ranges of about equal size, sorted, with the faults that one row shows.

    ``digest`` is null where role and text occur once in the conversation.
    """
    same = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    rows = rows.select("conv", "turn", "role", "text", same.alias("same"))
    seen = rows.groupBy(F.col("conv").alias("c"), F.col("same").alias("digest")).agg(
        F.count("*").alias("n"), F.min("turn").alias("first"), F.bool_or(F.col("turn").isNull()).alias("unplaced")
    )
    seen = seen.where("n > 1")
    joined = rows.join(seen, F.col("conv").eqNullSafe(F.col("c")) & (F.col("same") == F.col("digest")), "left")
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    later = F.when(F.col("unplaced"), F.col("turn").isNotNull()).otherwise(F.col("turn") > F.col("first"))
    truncated = ~F.right(body, F.lit(1)).isin(".", "!", "?")
    faults = F.when(body == "", "blank").when(later, "duplicate").when(truncated, "truncated")
    placed = joined.select(
        "conv", F.xxhash64("conv").alias("key"), "turn", "role", "text", "digest", "same", known.alias("initial"), faults.alias("fault")
    )
    code = F.when(F.col("fault").isin("blank", "duplicate"), DELETE).when(F.col("fault") == "truncated", F.upper("initial"))
    order = ["key", "conv", "turn", "role", "same"]
    placed = placed.withColumn("code", F.coalesce(code, "initial")).repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(placed.drop("same").withColumn("part", F.spark_partition_id()))


def _crossings(turns: DataFrame) -> dict[tuple[int, int], tuple[str, str, str | None]]:
    """For each conversation that crosses from one range to another, what its repair in each of them starts and ends with.

    By range and conversation key: the last role before it, the last role in
    it, and the initial of the turn before it. At most two conversations of
    each range can cross, so this is small.
    """
    ends = turns.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).toArrow().to_pylist()
    held: dict[int, set[int]] = {}
    for r in ends:
        for key in (r["low"], r["high"]):
            held.setdefault(key, set()).add(r["part"])
    crossing = [key for key, parts in held.items() if len(parts) > 1]
    if not crossing:
        return {}

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_conversations(batches):
            initials = table["initial"]
            for a, b, codes in _conversations(table):
                rows = [(first, *r[:3]) for first, found in all_repairs(codes).items() for r in found]
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": [table["key"][a].as_py()] * len(rows),
                        "part": [table["part"][a].as_py()] * len(rows),
                        "closes": [initials[b - 1].as_py()] * len(rows),
                        **{name: [r[i] for r in rows] for i, name in enumerate(("first", "last", "cost", "letters"))},
                    }
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("part").to_pylist()
        places = sorted({r["part"] for r in rows})
        found: dict[tuple[int, str], list[Edge]] = {}
        for r in rows:
            found.setdefault((places.index(r["part"]), r["first"]), []).append((r["last"], r["cost"], r["letters"], r["last"]))
        roles = lightest(len(places), lambda at, last: found.get((at, last), []), START, COMPLETE)[3]
        before = [None, *({r["part"]: r["closes"] for r in rows}[p] for p in places[:-1])]
        yield pa.RecordBatch.from_pydict(
            {"key": [rows[0]["key"]] * len(places), "part": places, "first": [START, *roles[:-1]], "last": list(roles), "before": before}
        )

    light = turns.where(F.col("key").isin(crossing)).select("key", "turn", "digest", "code", "initial", "part")
    repairs = light.mapInArrow(
        parts, "key bigint, part bigint, closes string, first string, last string, cost bigint, letters string"
    )
    joined = repairs.groupBy("key").applyInArrow(join, "key bigint, part bigint, first string, last string, before string")
    return {(r["part"], r["key"]): (r["first"], r["last"], r["before"]) for r in joined.toArrow().to_pylist()}


def repair_conversations(
    df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every turn of every conversation with what was wrong with it and what the cheapest repair does to it.

    Columns: the conversation's id, ``turn``, ``fault`` (blank, duplicate of an
    earlier turn's role and text, truncated before a full stop, or null),
    ``misplaced`` (its role may not follow that of the turn before it), ``edit``
    (K kept, R given another role, D deleted, I inserted), ``cost``, the
    ``role`` and ``text`` after the edit, and ``part`` and ``place``, by which
    the turns of a conversation are in order. Inserted turns have an empty text.

    Turns are ordered by ``turn``, nulls first, then by role and text. Null
    roles and texts count as one space, and rows of a null id as one
    conversation. Repeated rows are duplicates of each other. Rows that are
    equal in everything stay in one task. Other columns are ignored.
    """
    role_and_text = [F.coalesce(column, F.lit(" ")).alias(name) for column, name in ((role, "role"), (text, "text"))]
    rows = df.select(F.col(conv_id).alias("conv"), F.col(turn).cast("bigint").alias("turn"), *role_and_text)
    turns = _sorted_turns(rows)
    crossings = _crossings(turns)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for table in _whole_conversations(batches):
            initials, faults, part = table["initial"].to_pylist(), table["fault"].to_pylist(), table["part"][0].as_py()
            out: dict[str, list] = {name: [] for name in ("owner", "source", "fault", "misplaced", "edit", "cost", "role")}
            for a, b, codes in _conversations(table):
                first, last, before = crossings.get((part, table["key"][a].as_py()), (START, None, None))
                _, _, letters, after = repair(codes, first, (last,) if last else COMPLETE)
                at = a
                for edit, role in zip(letters, after):
                    source, fault, misplaced, cost = None, None, False, INSERT_COST
                    if edit != INSERT:
                        source, fault, code = at, faults[at], codes[at - a]
                        if code == DELETE and fault != "blank":
                            fault = "duplicate"
                        previous = initials[at - 1] if at > a else before
                        misplaced = previous is not None and previous + initials[at] not in ("su", "ua", "au")
                        cost = REROLE_COST * (edit == REROLE) + TRUNCATED_COST * code.isupper()
                        cost = DELETE_COST if edit == DELETE else cost
                        at += 1
                    new_role = ROLES[role] if edit in (INSERT, REROLE) else None
                    for name, value in zip(out, (a, source, fault, misplaced, edit, cost, new_role)):
                        out[name].append(value)
            n, source = len(out["edit"]), pa.array(out["source"], pa.int64())
            columns = [
                table["conv"].take(pa.array(out["owner"])),
                pa.array([part] * n, pa.int32()),
                pa.array(range(place, place + n), pa.int64()),
                table["turn"].take(source),
                *[pa.array(out[name], kind) for name, kind in _FOUND.items()],
                pc.coalesce(pa.array(out["role"], pa.string()), table["role"].take(source).combine_chunks().cast(pa.string())),
                pc.fill_null(table["text"].take(source), ""),
            ]
            place += n
            yield from pa.table(columns, names).to_batches(max_chunksize=10_000)

    kind = dict(turns.dtypes)["conv"]
    names = ["conv", "part", "place", "turn", *_FOUND, "role", "text"]
    schema = (
        f"conv {kind}, part int, place bigint, turn bigint, fault string, misplaced boolean, edit string, cost bigint, role string, text string"
    )
    return turns.mapInArrow(mend, schema).withColumnRenamed("conv", conv_id)


def summarize_repairs(repaired: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, its edits and a digest of what it became.

    ``gaps`` counts the whole numbers missing between its smallest and largest
    turn. ``audit`` has one letter per edit, in order, and ``repaired_sha256`` is
    the digest of all ``role:text`` that are left, joined by line breaks. The
    texts of a conversation pass through one task, as its digest needs them in
    order, but only one batch of them is held at a time.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conv = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv"] != conv:
                    if current is not None:
                        done.append(current.row(conv))
                    current, conv = _Summary(), row["conv"]
                current.add(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("conv", batch.schema.field("conv").type), *_SUMMED]))
            kind = batch.schema.field("conv").type
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row(conv)], schema=pa.schema([("conv", kind), *_SUMMED]))

    rows = repaired.withColumnRenamed(conv_id, "conv")
    rows = rows.repartition("conv").sortWithinPartitions("conv", "part", "place")
    counts = ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'string'}" for name, kind in _SUMMED)
    return rows.mapInArrow(summarize, f"conv {dict(rows.dtypes)['conv']}, {counts}").withColumnRenamed("conv", conv_id)


class _Summary:
    """What is added up over the turns of one conversation, in their order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.letters, self.digest, self.empty = [], hashlib.sha256(), True
        self.first = self.last = None
        self.turns = 0

    def add(self, row: dict) -> None:
        if row["fault"]:
            self.counts[row["fault"]] += 1
        self.counts["illegal"] += row["misplaced"]
        self.counts["cost"] += row["cost"]
        self.letters.append(row["edit"])
        if row["edit"] != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{row['role']}:{row['text']}".encode())
            self.empty = False
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last, self.turns = row["turn"], self.turns + 1

    def row(self, conv) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv": conv, "gaps": gaps, **self.counts, "audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}
