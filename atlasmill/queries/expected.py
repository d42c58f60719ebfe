"""Reference DuckDB SQL that the tests use to compute each query's expected result.

``sql/<module>/<query>.sql`` reads the input tables by name. Its optional first line,
``-- with: a, b``, lists the files in ``sql/shared`` that define the CTEs it depends on.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_WITH_DIRECTIVE = "-- with:"


def expected_sql(query: Callable) -> str | None:
    """Return the query's self-contained reference SQL, or ``None`` if it has no SQL equivalent."""
    sql_path = _SQL_DIR / query.__module__.rpartition(".")[2] / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    sql = sql_path.read_text(encoding="utf-8")
    if not sql.startswith(_WITH_DIRECTIVE):
        return sql
    names, _, body = sql.removeprefix(_WITH_DIRECTIVE).partition("\n")
    cte_paths = (
        _SQL_DIR / "shared" / f"{name.strip()}.sql" for name in names.split(",")
    )
    ctes = ",\n".join(path.read_text(encoding="utf-8").strip() for path in cte_paths)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{body})"
