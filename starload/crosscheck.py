"""Reference SQL for validating query results against another engine.

Each ``.sql`` file is stored next to its query's module. The SQL targets DuckDB, with a snapshot's tables
registered as views, and favours clarity over performance. Shared definitions are in ``terms.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def load_query_sql(query: Callable) -> str:
    """Load ``<query name>.sql`` from the query function's package and prepend the shared definitions."""
    package = query.__module__.rpartition(".")[0]
    shared_sql = files("starload").joinpath("terms.sql").read_text(encoding="utf-8")
    query_sql = (
        files(package).joinpath(f"{query.__name__}.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
