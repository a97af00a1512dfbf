"""DuckDB SQL reference implementations of the exact queries, used to validate the Spark jobs.

Each file is named after its query and may use the common table expressions in ``_shared.sql``. The
shop's tables must be registered as views. The SQL favors readability over scalability, and it
preserves decimal formatting only in top-level columns, not inside nested values.
"""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    filenames = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        name.removesuffix(".sql") for name in filenames if not name.startswith("_")
    )


def build_statement(query_name: str) -> str:
    """Build the full SQL statement for a query, including the shared CTEs."""
    return f"{_read('_shared')}SELECT * FROM (\n{_read(query_name)})"


def _read(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
