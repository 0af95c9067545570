"""Helper for running DuckDB queries against the corpus tables."""

from __future__ import annotations

import duckdb
import pyarrow as pa


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
