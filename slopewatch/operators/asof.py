"""As-of lookup: for each probe, the latest data row at or before a target time.

Spark has no as-of join, an inequality join per device is quadratic, and a window
over a device puts a busy one (one receiver may hold a large share of all rows)
into one task. Instead data rows and probes are sorted together by key and time.
That is one exchange, into ranges that cut through busy devices. Each task goes
once through its range and hands every probe the latest data row so far. Probes
before the first data row of a range take the last one of the ranges before it,
a table with one row per task. A row found for another key is no match.

Ties in the data time go to the smallest ``ties_smallest`` values, NULLs last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from slopewatch.operators.ranking import newest_key
from slopewatch.session import detached

_SORT_TS = "_asof_ts"
_ROW = "_asof_row"


def _latest_so_far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per probe of a sorted range the latest data row before it, then the last data row of the range."""
    part = TaskContext.get().partitionId()

    def answers(probes: pa.Array, found: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([probes, found, pa.array(np.full(len(found), part, np.int32))], ["probe", "found", "part"])

    latest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, probes = batch.column("row"), batch.column("probe")
        if latest is None:
            latest = pa.nulls(1, rows.type)
        is_data = rows.is_valid().to_numpy(zero_copy_only=False)
        newest = np.maximum.accumulate(np.where(is_data, np.arange(1, len(rows) + 1), 0))
        known = pa.concat_arrays([latest, rows])
        yield answers(probes.filter(pa.array(~is_data)), known.take(pa.array(newest[~is_data])))
        latest = known.take(pa.array(newest[-1:]))
    if latest is not None:
        yield answers(pa.nulls(1, probes.type), latest)


def asof_latest(
    probes: DataFrame,
    data: DataFrame,
    keys: Sequence[str],
    target: str,
    data_ts: str,
    payload: Sequence[str],
    ties_smallest: Sequence[str] = (),
    out: str = "match",
) -> DataFrame:
    """Return ``probes`` with a struct column ``out`` holding the matched data row's ``payload``.

    ``target`` is a probe column; the match is the data row of equal ``keys`` with
    the greatest ``data_ts`` at or before it. No match gives a NULL struct; a
    matched row with NULL fields gives a struct with NULL fields. NULL keys and
    times match nothing. The answers are computed once, into checkpoint files.

    For a few probes per key, ``asof_latest_few`` does the same without sorting ``data``.
    """
    key_cols = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    ties = [F.col(c).alias(f"tie{i}") for i, c in enumerate(ties_smallest)]
    match = F.struct(*key_cols, F.struct(*payload).alias("payload"))
    rows = data.dropna(subset=[*keys, data_ts]).select(*key_cols, F.col(data_ts).alias("at"), *ties, match.alias("row"))
    asked = probes.select(*key_cols, F.col(target).alias("at"), F.struct(*probes.columns).alias("probe"))
    both = rows.unionByName(asked, allowMissingColumns=True)

    # data before probes of the same time; among data of the same time, the winner last
    order = [*[f"k{i}" for i in range(len(keys))], "at", F.col("probe").isNotNull()]
    order += [F.col(f"tie{i}").desc_nulls_first() for i in range(len(ties))]
    schema = StructType().add("probe", both.schema["probe"].dataType).add("found", both.schema["row"].dataType)
    schema = schema.add("part", IntegerType())
    answered = detached(both.sort(*order).select("row", "probe").mapInArrow(_latest_so_far, schema))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = answered.where("probe is null").select("part", F.last("found", ignorenulls=True).over(earlier).alias("before"))
    found = answered.where("probe is not null").join(F.broadcast(handed_on), "part")
    found = found.select("probe", F.coalesce("found", "before").alias("found"))
    same_key = reduce(lambda a, b: a & b, [F.col(f"probe.{k}") == F.col(f"found.k{i}") for i, k in enumerate(keys)])
    return found.select("probe.*", F.when(same_key, F.col("found.payload")).alias(out))


def asof_latest_few(
    probes: DataFrame,
    data: DataFrame,
    keys: Sequence[str],
    target: str,
    data_ts: str,
    payload: Sequence[str],
    ties_smallest: Sequence[str] = (),
    out: str = "match",
) -> DataFrame:
    """``asof_latest`` for a few probes per key (such as one per device), in one pass over ``data``.

    Each data row meets the distinct targets of its key, keeps the pairs at or
    before the target, and a partial aggregate takes the newest per (key,
    target); probes then look their answer up by key and target. Data rows are
    repeated once per distinct target of their key, so this suits a bounded
    number of probes per key; a hot key is combined map-side.
    """
    keys = list(keys)
    probe_cols = probes.columns
    key_alias = {k: f"_asof_k{i}" for i, k in enumerate(keys)}
    targets = probes.select(
        *[F.col(k).alias(a) for k, a in key_alias.items()], F.col(target).alias("_asof_target")
    ).distinct()
    ties = {f"_asof_tie{i}": c for i, c in enumerate(ties_smallest)}
    rows = data.select(
        *[F.col(k).alias(a) for k, a in key_alias.items()],
        F.col(data_ts).alias(_SORT_TS),
        F.struct(*[F.col(c) for c in payload]).alias(_ROW),
        *[F.col(c).alias(alias) for alias, c in ties.items()],
    )
    group = [*key_alias.values(), "_asof_target"]
    best = (
        rows.join(targets, list(key_alias.values()))
        .where(F.col(_SORT_TS) <= F.col("_asof_target"))
        .groupBy(*group)
        .agg(F.max_by(F.col(_ROW), newest_key(_SORT_TS, list(ties))).alias(out))
    )
    cond = F.col(target) == F.col("_asof_target")
    for k, a in key_alias.items():
        cond = cond & (F.col(k) == F.col(a))
    return probes.join(best, cond, "left").select(*[F.col(c) for c in probe_cols], out)
