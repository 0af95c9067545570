"""DuckDB reference queries for testing the corpus job results that can be expressed in SQL."""

from __future__ import annotations

from pathlib import Path


def load_query(name: str) -> str:
    """Load the query in ``<name>.sql``, which runs against the input tables."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
