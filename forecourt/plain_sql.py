"""Reference SQL queries that define what the jobs compute.

Each package keeps its queries in its ``sql`` folder. They are written for DuckDB and favour clarity over
scalability, and the tests compare every job with its reference query. A file declares its dependencies in a
``-- with:`` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str, *extra_package_dirs: Path) -> str:
    """Load the query in ``<name>.sql``, prepending its dependencies as common table expressions.

    Queries are looked up in this library first, then in ``extra_package_dirs``, which must have the same layout.
    """
    *dependencies, (_, query) = _resolve_dependencies(
        name, (_PACKAGE_DIR, *extra_package_dirs)
    ).items()
    if not dependencies:
        return query
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_dependencies(name: str, package_dirs: tuple[Path, ...]) -> dict[str, str]:
    """Return the query and its transitive dependencies by name, in topological order with the query last."""
    paths = [
        path
        for package_dir in package_dirs
        for path in package_dir.glob(f"*/sql/{name}.sql")
    ]
    if not paths:
        raise LookupError(f"there is no SQL statement named {name}")
    sql = paths[0].read_text(encoding="utf-8")
    dependencies = {}
    for line in re.findall(r"^-- with: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            dependencies |= _resolve_dependencies(dependency, package_dirs)
    return dependencies | {name: sql}
