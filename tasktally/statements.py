"""Reference SQL statements for jobs whose results can be expressed in SQL.

Each is stored next to its job as ``NAME.sql``, written in the DuckDB dialect for clarity over
speed. Tests check job output against them. Input tables must exist as views with the same names.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_COMMON_CTES_PATH = _PACKAGE / "sources" / "common_terms.sql"


def list_statement_names() -> list[str]:
    """Return the names of all jobs that have a reference SQL statement."""
    return sorted(
        path.stem for path in _PACKAGE.rglob("*.sql") if path != _COMMON_CTES_PATH
    )


def load_statement(name: str) -> str:
    """Load a job's SQL statement with the shared CTEs prepended."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    ctes, query = (
        sql_file.read_text(encoding="utf-8") for sql_file in (_COMMON_CTES_PATH, path)
    )
    return f"{ctes}SELECT * FROM (\n{query})"
