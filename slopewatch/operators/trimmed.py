"""Trimmed mean per group in one pass, without gathering a group's values in one place.

The mean of the values left after dropping the ``trim`` lowest and ``trim``
highest equals ``(sum(all) - sum(lowest trim) - sum(highest trim)) / (n - 2*trim)``.
Every task reduces the rows it reads to one row per group with the count, the
sum and the ``trim`` lowest and highest values. Only those are exchanged, so a
very dense group never has to fit in one task.

Sums are taken in decimal so the result does not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,12)"
# Rows that a task holds before it reduces them.
ROWS_AT_ONCE = 1 << 18


def _group_numbers(keys: list[pa.ChunkedArray]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's group, and the first row of each group; nulls are equal."""
    numbers = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        codes = key.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        _, numbers = np.unique(numbers * (int(codes.max()) + 1) + codes, return_inverse=True)
    _, first = np.unique(numbers, return_index=True)
    return numbers, first


def _reduced(table: pa.Table, n_keys: int, trim: int) -> pa.RecordBatch:
    """One row per group: keys, number of rows, then for each value column count, sum, lowest and highest values."""
    numbers, first = _group_numbers(table.columns[:n_keys])
    columns = [table.column(i).combine_chunks().take(pa.array(first)) for i in range(n_keys)]
    columns.append(pa.array(np.bincount(numbers, minlength=len(first))))
    for column in table.columns[n_keys:]:
        column = column.combine_chunks()
        held = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
        values = column.take(pa.array(held))
        order = np.lexsort((values.cast(pa.float64()).to_numpy(), numbers[held]))
        sizes = np.bincount(numbers[held], minlength=len(first))
        ends = np.cumsum(sizes)
        place = np.arange(len(held)) - np.repeat(ends - sizes, sizes)
        sums = pa.table({"group": numbers[held], "v": values}).group_by("group").aggregate([("v", "sum")])
        at = np.full(len(first), -1)
        at[sums["group"].to_numpy()] = np.arange(len(sums))
        columns += [pa.array(sizes), sums["v_sum"].combine_chunks().cast(values.type).take(pa.array(at, mask=at < 0))]
        for kept in (place < trim, place >= np.repeat(sizes, sizes) - trim):
            edges = np.r_[0, np.cumsum(np.minimum(sizes, trim))].astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(edges), values.take(pa.array(order[kept]))))
    return pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(columns))])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast(SUM_TYPE), lambda total, v: (total + v).cast(SUM_TYPE))


def trimmed_means(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], trim: int = 14, prefix: str = "mean_", rows: str | None = None
) -> DataFrame:
    """One row per ``keys`` having a non-NULL value, with ``prefix + col`` trimmed means.

    Each column is trimmed separately over its own non-NULL values (repeats count
    as often as they occur; NaN counts as NULL). Fewer than ``2*trim + 1`` values
    give NULL. With ``rows``, a column of that name counts all rows, and keys
    without any value are kept as well.
    """
    keys = list(keys)
    values = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).cast(SUM_TYPE).alias(c) for c in value_cols]
    picked = df.select(*keys, *values)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= ROWS_AT_ONCE:
                yield _reduced(pa.Table.from_batches(waiting), len(keys), trim)
                waiting = []
        if waiting:
            yield _reduced(pa.Table.from_batches(waiting), len(keys), trim)

    fields = [f"`{k}` {kind}" for k, kind in picked.dtypes[: len(keys)]] + ["_rows bigint"]
    sums = [F.sum("_rows").alias("_rows")]
    means = []
    for i, c in enumerate(value_cols):
        fields += [f"_n{i} bigint", f"_sum{i} {SUM_TYPE}", f"_low{i} array<{SUM_TYPE}>", f"_high{i} array<{SUM_TYPE}>"]
        sums += [F.sum(f"_n{i}").alias(f"_n{i}"), F.sum(f"_sum{i}").cast(SUM_TYPE).alias(f"_sum{i}")]
        sums += [F.sort_array(F.flatten(F.collect_list(f"_{end}{i}")), asc).alias(f"_{end}{i}") for end, asc in (("low", True), ("high", False))]
        kept = F.col(f"_sum{i}") - _total(F.slice(f"_low{i}", 1, trim)) - _total(F.slice(f"_high{i}", 1, trim))
        left = F.col(f"_n{i}") - 2 * trim
        means.append(F.when(left > 0, kept.cast("double") / left.cast("double")).alias(f"{prefix}{c}"))
    found = picked.mapInArrow(reduce, ", ".join(fields)).groupBy(*keys).agg(*sums)
    if rows is None:
        found = found.where(" + ".join(f"_n{i}" for i in range(len(value_cols))) + " > 0")
    return found.select(*keys, *([F.col("_rows").alias(rows)] if rows else []), *means)
