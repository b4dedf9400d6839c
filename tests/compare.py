"""Row-set comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = (
    "sensor_config", "gnss_positions", "logger_manifest", "logger_files", "logger_readings",
    "telemetry_current", "telemetry_history", "telemetry_history_upper", "results", "report_files", "camera_pages", "camera_images",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 2):.2f}"))
        elif isinstance(v, (_dt.datetime, _dt.date)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, spark_cols, sql_rows, sql_cols, limit: int = 5) -> list[str]:
    """Differences between two row sets, columns matched by name; empty when equal."""
    assert sorted(spark_cols) == sorted(sql_cols), (spark_cols, sql_cols)
    idx = [sql_cols.index(c) for c in spark_cols]
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(r[i]) for i in idx) for r in sql_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   sql {y}")
            if len(problems) >= limit:
                break
    return problems
