"""Packing tokenised examples into training sequences of a fixed length."""

from __future__ import annotations

import itertools
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewatch.llm.byte_bpe import loaded

# Examples that compete for a place at the same time.
POOL = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. A gap of at least ``cut_from`` tokens is filled by cutting an example."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    cut_from: int | None = 32


def fill_sequences(sizes: np.ndarray, loss_from: np.ndarray, limits: Limits) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (example, start, length), using every token of every example once.

    ``loss_from`` is where the tokens that bear loss begin in each example.
    Sequences are filled one at a time. The next example is the one whose needs
    (tokens, segments, loss-bearing tokens, each as a share of its limit) have
    the largest dot product with what the sequence has left. Examples longer
    than a sequence are cut. The last sequence may be far from full.
    """
    start, end = np.zeros(len(sizes), np.int64), np.asarray(sizes, np.int64).copy()
    from_ = np.asarray(loss_from, np.int64)
    alive = np.flatnonzero(end > 0)
    while alive.size:
        room, segments, loss_room = limits.tokens, limits.segments, limits.loss_tokens
        sequence: list[tuple[int, int, int]] = []
        while room and segments and alive.size:
            need = end[alive] - start[alive]
            loss = end[alive] - np.maximum(start[alive], from_[alive])
            np.maximum(loss, 0, out=loss)
            dot = need * (room / limits.tokens**2) + loss * (loss_room / limits.loss_tokens**2)
            fits = (need <= room) & (loss <= loss_room)
            best = int(np.where(fits, dot, -1.0).argmax())
            if fits[best]:
                take, used = int(need[best]), int(loss[best])
            else:  # nothing fits whole: the longest example gives the part that does
                best = int(need.argmax())
                item = alive[best]
                free = max(0, int(from_[item] - start[item]))
                take = min(room, int(need[best]), free + loss_room)
                too_small = limits.cut_from is None or take < limits.cut_from
                if take == 0 or (sequence and too_small):
                    break
                used = max(0, take - free)
            item = int(alive[best])
            sequence.append((item, int(start[item]), take))
            start[item] += take
            room, segments, loss_room = room - take, segments - 1, loss_room - used
            if start[item] == end[item]:
                alive = np.delete(alive, best)
        yield sequence


@dataclass
class Part:
    """Tokens ``start`` to ``end`` of a row, of which those from ``loss_from`` on bear loss."""

    row_id: int
    tokens: array
    loss_from: int
    start: int
    end: int


def _pack(batches: Iterator[pa.RecordBatch], encode, end_id: int, limits: Limits, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Tokenise and pack the rows of one task, a pool at a time."""
    numbers = itertools.count(TaskContext.get().partitionId() << 32)

    def rows(sequence: list[Part]) -> Iterator[tuple]:
        number, offset = next(numbers), 0
        for p in sequence:
            ids = p.tokens[p.start : p.end]
            yield p.row_id, p.start, len(ids), zlib.crc32(ids), len(p.tokens), number, offset, ids
            offset += len(ids)

    def placed(pool: list[Part], last: bool) -> tuple[pa.RecordBatch, list[Part]]:
        sizes = np.array([p.end - p.start for p in pool])
        loss_from = np.array([p.loss_from - p.start for p in pool])
        sequences = [
            [replace(pool[i], start=pool[i].start + at, end=pool[i].start + at + n) for i, at, n in sequence]
            for sequence in fill_sequences(sizes, loss_from, limits)
        ]
        waiting = [] if last else sequences.pop()  # not full yet: its parts join the next pool
        columns = list(zip(*[row for sequence in sequences for row in rows(sequence)])) or [[]] * 8
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema), waiting

    pool: list[Part] = []
    for batch in batches:
        for row_id, prompt, text in zip(*(c.to_pylist() for c in batch.columns)):
            tokens = encode(prompt or "")
            loss_from = len(tokens)
            tokens += encode(text or "")
            tokens.append(end_id)
            pool.append(Part(row_id, tokens, loss_from, 0, len(tokens)))
            if len(pool) >= POOL:
                done, pool = placed(pool, last=False)
                yield done
    if pool:
        yield placed(pool, last=True)[0]


def pack_documents(
    df: DataFrame,
    vocabulary: str,
    text: str = "text",
    row_id: str = "doc_id",
    prompt: str | None = None,
    end_id: int = 1,
    limits: Limits = Limits(),
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with the sequence it is in and its place there.

    ``vocabulary`` is the content of a byte-level BPE file of the ``tokenizers``
    library. A row's tokens are those of ``prompt`` (a column, if given; they
    bear no loss), those of the text and ``end_id``. Null counts as empty, so
    every row has at least one token. Returns the id, ``start``, ``length`` and
    ``ids_crc32`` of the piece (ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` and, if asked for, ``ids``.

    Each task packs the rows it reads, so nothing is shuffled and only one
    sequence per task may be far from full. Repeated rows are packed as often
    as they occur.
    """
    kind = dict(df.dtypes)[row_id]
    fields = [("row_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int64()))] * with_ids)
    names = ", ".join(f"{f.name} {'array<bigint>' if f.name == 'ids' else 'bigint'}" for f in schema)
    given = df.select(
        F.col(row_id).cast("bigint"),
        (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"),
        F.col(text).alias("text"),
    )
    packed = given.mapInArrow(lambda batches: _pack(batches, loaded(vocabulary).encode, end_id, limits, schema), names)
    return packed.select(F.col("row_id").cast(kind).alias(row_id), *[f.name for f in schema][1:])
