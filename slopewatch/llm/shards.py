"""Sorting rows into shards of nearly equal size with one exchange (histogram sort)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A row's place in the order is its key and, among equal keys, a hash: 128 bits in all.
HALF = 64
TOP = np.uint64(1 << 63)


def _split(places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The key and hash halves of places."""
    return (
        np.array([p >> HALF for p in places], np.uint64),
        np.array([p & ((1 << HALF) - 1) for p in places], np.uint64),
    )


def _boundaries_reached(keys: pa.Array, ties: pa.Array, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many of the sorted boundaries are at or before each row."""
    key, tie = (np.asarray(a).astype(np.int64).view(np.uint64) ^ TOP for a in (keys, ties))
    first, last = np.searchsorted(bounds[0], key, "left"), np.searchsorted(bounds[0], key, "right")
    reached = first.copy()
    for at in np.unique(first[last > first]):  # rows whose key is also a boundary's
        rows = np.flatnonzero((first == at) & (last > first))
        reached[rows] += np.searchsorted(bounds[1][at : last[rows[0]]], tie[rows], "right")
    return reached


def _histogram(rows: DataFrame, places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows before each of the sorted places."""
    bounds = _split(places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, n = np.zeros(len(places) + 1, np.int64), np.zeros(len(places) + 1, np.int64)
        for batch in batches:
            reached = _boundaries_reached(batch["key"], batch["tie"], bounds)
            np.add.at(size, reached, np.asarray(batch["size"]))
            n += np.bincount(reached, minlength=n.size)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(n[used])], ["cell", "size", "n"])

    counted = rows.mapInArrow(count, "cell bigint, size bigint, n bigint").groupBy("cell").agg(F.sum("size"), F.sum("n"))
    size, n = np.zeros(len(places) + 1, np.int64), np.zeros(len(places) + 1, np.int64)
    for cell, s, c in counted.collect():
        size[cell], n[cell] = s, c
    return size.cumsum()[:-1], n.cumsum()[:-1]


def find_splitters(rows: DataFrame, parts: int, tolerance: float, probes: int = 12) -> tuple[list[int], np.ndarray]:
    """Places that cut ``rows`` (``key``, ``tie``, ``size``) into parts of equal bytes, and the rows before each.

    Every splitter starts with the range of all keys. A round counts the exact bytes
    before a few places within each open range and keeps the gap that holds the
    splitter's target, until a counted place is within ``tolerance`` of a part's
    size or no row is left between the two ends.
    """
    total, least, most = rows.agg(F.sum("size"), F.min("key"), F.max("key")).first()
    total = total or 0
    targets = [total * i / parts for i in range(1, parts)]
    ends = ((least or 0) + (1 << HALF - 1)) << HALF, ((most or 0) + (1 << HALF - 1) + 1) << HALF
    low, high = [ends[0]] * len(targets), [ends[1]] * len(targets)
    low_size, high_size = [0] * len(targets), [total] * len(targets)
    found: dict[int, tuple[int, int]] = {}
    low_rows: list[int] = [0] * len(targets)
    high_rows: list[int | None] = [None] * len(targets)
    while len(found) < len(targets):
        open_ = [i for i in range(len(targets)) if i not in found]
        places = sorted(
            {low[i] + (high[i] - low[i]) * j // (probes + 1) for i in open_ for j in range(1, probes + 1)} - {0}
        )
        size, n = _histogram(rows, places)
        # bytes before a place never fall from one place to the next, so each target lies between two of them
        for i, at in zip(open_, np.searchsorted(size, [targets[i] for i in open_], "right").tolist()):
            if at and places[at - 1] > low[i]:
                low[i], low_size[i], low_rows[i] = places[at - 1], int(size[at - 1]), int(n[at - 1])
            if at < len(places) and places[at] < high[i]:
                high[i], high_size[i], high_rows[i] = places[at], int(size[at]), int(n[at])
            near = [(abs(low_size[i] - targets[i]), low[i], low_rows[i])]
            if high_rows[i] is not None:
                near.append((abs(high_size[i] - targets[i]), high[i], high_rows[i]))
            near = min(near)
            one_row = high_rows[i] is not None and high_rows[i] - low_rows[i] <= 1
            if near[0] <= tolerance * total / parts or one_row or high[i] - low[i] <= 1:
                found[i] = near[1:]
    ordered = sorted(found.values())
    return [place for place, _ in ordered], np.array([n for _, n in ordered], np.int64)


def shard_rows(
    df: DataFrame,
    shards: int,
    size: Column,
    key: str = "doc_id",
    tie: str = "text",
    tolerance: float = 0.002,
    piece_bytes: int = 128 << 20,
) -> DataFrame:
    """``df`` in the order of ``key``, cut into ``shards`` of nearly equal total ``size``.

    Returns all columns and ``shard`` and ``slot``, the row's position in its
    shard from 0 without gaps; columns of those names are replaced. ``key`` is
    an integer column, nulls first. Equal keys are ordered by a hash of ``tie``
    and may be spread over several shards; only rows equal in both stay
    together. Shards larger than ``piece_bytes`` are sorted in several tasks.
    """
    place = [
        F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))).alias("key"),
        F.xxhash64(tie).alias("tie"),
    ]
    rows = df.select(*place, size.cast("bigint").alias("size")).persist()
    total = rows.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * piece_bytes)))
    places, before = find_splitters(rows, shards * pieces, tolerance) if total else ([], np.empty(0, np.int64))
    rows.unpersist()
    bounds = _split(places)
    starts = np.r_[0, before]

    @F.arrow_udf("struct<piece: int, ahead: bigint>")
    def locate(keys: pa.Array, ties: pa.Array) -> pa.Array:
        piece = _boundaries_reached(keys, ties, bounds)
        ahead = starts[piece] - starts[piece // pieces * pieces]
        return pa.StructArray.from_arrays([pa.array(piece, pa.int32()), pa.array(ahead)], ["piece", "ahead"])

    given = [c for c in df.columns if c not in ("shard", "slot")]
    in_piece = F.row_number().over(Window.partitionBy("at.piece").orderBy("place.key", "place.tie"))
    return (
        df.select(F.struct(*given).alias("row"), F.struct(*place).alias("place"))
        .withColumn("at", locate("place.key", "place.tie"))
        .select(
            "row.*",
            F.floor(F.col("at.piece") / pieces).cast("int").alias("shard"),
            (F.col("at.ahead") + in_piece - 1).alias("slot"),
        )
    )
