"""Near-duplicate detection by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from slopewatch.llm.components import connected_components
from slopewatch.llm.staging import cut_lineage

BITS = 64
# Shingles hashed at a time, so that a very long text needs no more memory than others.
BLOCK = 1 << 15
# Filing a fingerprint under one more key takes about as long as so many comparisons.
COMPARISONS_PER_KEY = 1000
# What names a bucket: a segment key and, for large ones, a pair of blocks.
CELL = ["key", "first", "second"]


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of a text as an unsigned 64-bit integer.

    ASCII letters are lower-cased and words are separated by ASCII white space.
    A bit is set if it is set in more than half of the XXH64 values (seed 42)
    of the shingles, repeats included. A text shorter than one shingle is one
    shingle; a null text or one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = list(zip([0, *ends], ends[k - 1 :]))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), BLOCK):
        hashes = np.array([digest(joined[a : b - 1], 42) for a, b in spans[at : at + BLOCK]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(spans), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words_per_shingle: int = 4) -> Column:
    """:func:`fingerprint` as a column of signed 64-bit integers with the same bits."""

    @F.pandas_udf(LongType())
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.array([fingerprint(t, words_per_shingle) for t in batch], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return simhash(text)


def _segments(count: int, max_distance: int) -> list[tuple[int, int, int]]:
    """First bit, end and radius of ``count`` segments of which two near fingerprints share at least one.

    Their differing bits cannot exceed the radius in every segment at once.
    """
    radius, more = divmod(max_distance, count)
    bounds = [BITS * i // count for i in range(count + 1)]
    return [(low, high, radius - (i > more)) for i, (low, high) in enumerate(zip(bounds, bounds[1:])) if radius >= (i > more)]


def segment_count(fingerprints: int, max_distance: int) -> int:
    """The number of segments with the least work for a table of so many fingerprints.

    Few wide segments need more keys per fingerprint; in many narrow ones the
    buckets, and with them the comparisons, grow with the table.
    """

    def work(count: int) -> float:
        total = 0.0
        for low, high, radius in _segments(count, max_distance):
            keys = sum(comb((high - low) // 2, turned) for turned in range(radius + 1))
            total += keys * (COMPARISONS_PER_KEY + fingerprints * keys / 2 ** (high - low))
        return total

    return min(range(max(2, max_distance // 2 + 1), 1, -1), key=work)


def segment_keys(fp: Column, max_distance: int, count: int) -> Column:
    """Keys under which any two fingerprints at most ``max_distance`` bits apart meet at least once.

    Every fingerprint is filed under its own value of each segment and under
    those with up to the segment's radius of zeros turned into ones. Two near
    values meet at the latest where all bits that either of them has are set.
    """

    def keys(i: int, low: int, high: int, radius: int) -> Column:
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        turned = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(high - low), n)]
        ball = F.filter(F.array(*[F.lit(b).cast("bigint") for b in turned]), lambda b: value.bitwiseAND(b) == 0)
        return F.transform(ball, lambda b: value.bitwiseOR(b).bitwiseOR(F.lit(i << 58)))

    return F.flatten(F.array(*[keys(i, *segment) for i, segment in enumerate(_segments(count, max_distance))]))


def _near_groups(values: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Positions of each set of two or more fingerprints connected by near pairs."""
    left = np.arange(values.size)
    while left.size > 1:
        members, left = [left[0]], left[1:]
        for at in members:  # grows while it is read
            near = np.bitwise_count(values[left] ^ values[at]) <= max_distance
            members.extend(left[near])
            left = left[~near]
            if not left.size:
                break
        if len(members) > 1:
            yield np.array(members)


def _bucket_links(frames: Iterator[pd.DataFrame], max_distance: int, scan: int = 48) -> Iterator[pd.DataFrame]:
    """Links within each bucket of a stream sorted by bucket: each connected set as a star on its smallest node."""

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        cells, nodes = frame[CELL].to_numpy(), frame["node"].to_numpy()
        values = frame["fp"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(cells)])
        group = np.repeat(np.arange(len(starts)), sizes)
        hit = sizes > scan
        for step in range(1, min(scan, int(sizes.max()))):
            near = (group[step:] == group[:-step]) & (np.bitwise_count(values[step:] ^ values[:-step]) <= max_distance)
            hit[group[step:][near]] = True
        found = []
        for g in np.flatnonzero(hit):
            span = slice(starts[g], starts[g] + sizes[g])
            for members in _near_groups(values[span], max_distance):
                ids = nodes[span][members]
                found.append(np.column_stack([ids, np.full(ids.size, ids.min())])[ids != ids.min()])
        pairs = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
        return pd.DataFrame({"node": pairs[:, 0], "other": pairs[:, 1]})

    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        cells = frame[CELL].to_numpy()
        changes = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
        last = held[-1][CELL].to_numpy()[-1] if held else cells[0]
        if (cells[0] != last).any():
            changes = np.r_[0, changes]
        if changes.size:  # the last bucket may go on in the next frame
            held.append(frame.iloc[: changes[-1]])
            yield links(pd.concat(held))
            held = [frame.iloc[changes[-1] :]]
        else:
            held.append(frame)
    if held:
        yield links(pd.concat(held))


def near_links(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 1 << 15, segments: int | None = None
) -> DataFrame:
    """Links (``node``, ``other``) that connect all fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has distinct values ``fp`` with an integer ``node`` each.
    Buckets with more than ``block_rows`` fingerprints are cut into blocks, and
    each pair of blocks becomes a bucket of its own: no task ever holds more
    than two blocks of one key, and no pair is lost. A bucket returns fewer
    links than it has fingerprints, however many of them are near each other.
    The number of ``segments`` changes the work, not the groups; by default it
    follows from the size of the table.
    """
    segments = segments or segment_count(fingerprints.count(), max_distance)
    filed = fingerprints.select("fp", "node", F.explode(segment_keys(F.col("fp"), max_distance, segments)).alias("key"))
    large = (
        filed.groupBy("key")
        .count()
        .where(F.col("count") > block_rows)
        .select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    buckets = (
        filed.join(large, "key", "left")
        .select("key", "fp", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
        .select("key", F.least("own", "with").alias("first"), F.greatest("own", "with").alias("second"), "fp", "node")
    )
    return (
        buckets.repartition("key", "first", "second")
        .sortWithinPartitions("key", "first", "second")
        .mapInPandas(lambda frames: _bucket_links(frames, max_distance), "node bigint, other bigint")
    )


def _grouped_rows(df: DataFrame, text: str, row_id: str, words_per_shingle: int, max_distance: int, block_rows: int) -> DataFrame:
    """Per row: ``row_id``, ``fp``, its group's smallest id as ``component_id`` and smallest fingerprint as ``component``.

    Groups are told apart by fingerprints, as two of them can share an id that repeats.
    """
    rows = cut_lineage(
        df.select(F.col(row_id).alias("row_id"), fingerprint_column(F.col(text), words_per_shingle).alias("fp"))
    )
    nodes = cut_lineage(rows.groupBy("fp").agg(F.min("row_id").alias("smallest")))
    links = near_links(nodes.select("fp", F.col("fp").alias("node")), max_distance, block_rows)
    found = connected_components(links)
    linked = found.select(F.col("node").alias("fp"), "component").union(found.select("component", "component").distinct())
    ids = linked.join(nodes, "fp").groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = nodes.join(linked.join(ids, "component"), "fp", "left").select(
        "fp", F.coalesce("component_id", "smallest").alias("component_id"), F.coalesce("component", "fp").alias("component")
    )
    return rows.join(named, "fp")


def near_duplicate_groups(
    df: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    words_per_shingle: int = 4,
    max_distance: int = 4,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """Per row: its fingerprint (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Rows are linked when their fingerprints differ by at most ``max_distance``
    bits, directly or through other rows; a row without near copies is its own
    group. Null and empty texts have fingerprint zero and are linked like any
    other. Rows that repeat an id are linked by their own texts only. Other
    columns are ignored, whatever their names.
    """
    return _grouped_rows(df, text, row_id, words_per_shingle, max_distance, block_rows).select(
        F.col("row_id").alias(row_id),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    df: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    words_per_shingle: int = 4,
    max_distance: int = 4,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id, with all its columns.

    Where an id has several texts, each is judged by its own fingerprint; of
    those in one group that of the smallest fingerprint stays, and of rows with
    the same id and fingerprint any one.
    """
    groups = cut_lineage(_grouped_rows(df, text, row_id, words_per_shingle, max_distance, block_rows))
    groups = groups.select(F.col("row_id").alias("member_id"), F.col("fp").alias("member_fp"), "component_id", "component")
    several = groups.groupBy("member_id").count().where("count > 1").select("member_id")
    own = F.col(row_id) == F.col("member_id")
    left = df.join(groups.where("component_id != member_id").select("member_id"), own, "left_anti")
    if several.isEmpty():
        return left
    first = F.min(F.struct("member_id", "member_fp"))
    stays = groups.groupBy("component").agg(first.alias("stays")).select("stays.*")
    again = df.join(several, own, "left_semi").withColumn("own_fp", fingerprint_column(F.col(text), words_per_shingle))
    again = again.join(stays, own & (F.col("own_fp") == F.col("member_fp"))).dropDuplicates(["member_id", "member_fp"])
    return left.join(several, own, "left_anti").unionByName(again.drop("member_id", "member_fp", "own_fp"))
