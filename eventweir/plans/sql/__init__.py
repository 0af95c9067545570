"""DuckDB reference queries that tests use to verify the jobs with exact results.

Each ``<job>.sql`` queries the input tables and must run in the UTC time zone. It may reference
any file in ``shared/`` as a table.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def load_job_sql(job_name: str) -> str:
    """Return the self-contained reference query for ``job_name``."""
    return with_shared_ctes((_SQL_FOLDER / f"{job_name}.sql").read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, in dependency order."""
    shared_sql = {
        path.stem: path.read_text() for path in (_SQL_FOLDER / "shared").glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in shared_sql and name not in ctes:
                collect_ctes(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    collect_ctes(query)
    if not ctes:
        return query
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})"
