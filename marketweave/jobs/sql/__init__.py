"""DuckDB reference queries that define the expected output of each job with an exact result.

Each ``<job>.sql`` is a specification that the job is tested against and is not meant to run at
scale. It reads the stored tables as views of the same names and may reference CTEs in ``shared/``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _read_sql_files(folder) -> dict[str, str]:
    entries = sorted(folder.iterdir(), key=lambda entry: entry.name)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def _resolve_cte_dependencies(
    query: str, shared_ctes: dict[str, str]
) -> dict[str, str]:
    """Return the shared CTEs that a query transitively depends on, in dependency order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        if name in shared_ctes:
            dependencies |= _resolve_cte_dependencies(
                shared_ctes[name], shared_ctes
            ) | {name: shared_ctes[name]}
    return dependencies


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query references, making it a self-contained statement."""
    dependencies = _resolve_cte_dependencies(
        query, _read_sql_files(_SQL_DIR / "shared")
    )
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if cte_sql else query


def load_job_queries() -> dict[str, str]:
    """Return the self-contained reference queries, keyed by job name."""
    return {
        job: with_shared_ctes(query) for job, query in _read_sql_files(_SQL_DIR).items()
    }
