"""Reference SQL for each query, used as documentation and to compute expected results in tests.

A definition is the file ``sql/<query>.sql`` in the query's package. It is DuckDB SQL over the raw
extracts, written for clarity rather than scale, and no job runs it. All definitions may use the
Silver CTEs defined in ``plans/silver.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's self-contained reference SQL, or ``None`` if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_silver_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_silver_ctes(statement: str) -> str:
    """Wrap a SQL statement so that it can reference the Silver CTEs."""
    silver_ctes = (files("tillhouse.plans") / "silver.sql").read_text(encoding="utf-8")
    return f"{silver_ctes}SELECT * FROM (\n{statement}\n)"
