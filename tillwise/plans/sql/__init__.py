"""Reference implementations of the jobs in plain DuckDB SQL, using the same table names.

These statements use the naive patterns (global ranks, range joins, self joins) that the jobs avoid,
so they both document the expected results and validate the distributed versions. A file named after
a job defines that job with its default parameters; the others are shared CTEs. A ``-- uses:``
directive lists the files that a statement depends on.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        for dependency in (
            line.removeprefix(_USES_DIRECTIVE).split()
            if line.startswith(_USES_DIRECTIVE)
            else ()
        ):
            if dependency not in statements:
                _collect_dependencies(dependency, statements)
    statements[name] = sql


def render_sql(name: str) -> str:
    """Render the named statement as a single query, with its dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
