"""Top-1 per group as aggregates, so hot groups are combined map-side.

``max_by`` / ``min_by`` with a struct ordering key run as partial aggregates:
each task reduces its rows to one candidate per group before the shuffle, so a
group holding a third of all rows costs no more network than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _smallest_first_key(cols: Sequence[str]) -> list[Column]:
    """Key parts under which the smallest non-NULL value compares lowest (NULLs last)."""
    parts: list[Column] = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return parts


def _smallest_wins_as_max_key(cols: Sequence[str]) -> list[Column]:
    """Key parts under which the smallest non-NULL value compares highest (NULLs last)."""
    parts: list[Column] = []
    for c in cols:
        parts += [F.col(c).isNotNull(), -F.col(c)]
    return parts


def newest_key(ts: str, ties_smallest: Sequence[str] = ()) -> Column:
    """Ordering key whose maximum is the newest row, ties to the smallest tie columns."""
    return F.struct(F.col(ts), *_smallest_wins_as_max_key(ties_smallest))


def oldest_key(ts: str, ties_smallest: Sequence[str] = ()) -> Column:
    """Ordering key whose minimum is the oldest row, ties to the smallest tie columns."""
    return F.struct(F.col(ts), *_smallest_first_key(ties_smallest))


def pick_newest(
    df: DataFrame, keys: Sequence[str], ts: str, ties_smallest: Sequence[str] = (), cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``ts``, ties to the smallest tie columns."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    row = F.max_by(F.struct(*[F.col(c) for c in cols]), newest_key(ts, ties_smallest)).alias("_w")
    return df.groupBy(*keys).agg(row).select(*keys, "_w.*")


def pick_oldest(
    df: DataFrame, keys: Sequence[str], ts: str, ties_smallest: Sequence[str] = (), cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row with the least ``ts``, ties to the smallest tie columns."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    row = F.min_by(F.struct(*[F.col(c) for c in cols]), oldest_key(ts, ties_smallest)).alias("_w")
    return df.groupBy(*keys).agg(row).select(*keys, "_w.*")


def pick_first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is least."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    row = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(row).select(*keys, "_w.*")
