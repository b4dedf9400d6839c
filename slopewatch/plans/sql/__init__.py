"""DuckDB SQL stating the expected rows of queries, one file per query, used as independent checks."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL over the tables registered as views under their names."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
