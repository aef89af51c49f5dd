"""Load the SQL files that define each query's expected result."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from pathlib import Path

_QUERIES_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def load_equivalent_sql(query: Callable) -> str | None:
    """Return a query function's equivalent SQL over the input tables, or None if it has none.

    The SQL file is in the same directory as the function's module. Dependencies declared in a
    ``-- uses:`` line are prepended as CTEs.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in dict(_resolve_dependencies(path)).items()
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def _resolve_dependencies(path: Path) -> Iterator[tuple[str, str]]:
    """Yield ``(name, sql)`` for a file's transitive dependencies, each after its own dependencies.

    Names are resolved in the file's own directory first, then across all query subpackages.
    """
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith(_USES_PREFIX):
            for name in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                dependency_path = path.with_name(f"{name}.sql")
                if not dependency_path.exists():
                    (dependency_path,) = _QUERIES_DIR.glob(f"*/{dependency_path.name}")
                yield from _resolve_dependencies(dependency_path)
                yield name, dependency_path.read_text(encoding="utf-8")
