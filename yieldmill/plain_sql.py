"""DuckDB SQL reference implementations of the predefined queries, used by the tests to verify results.

Each domain package keeps these statements in its `sql` directory. They favour clarity over performance and read
the tables of a data directory as views. A `-- uses: a, b` line makes other statements available as named CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _files()


def load_plain_sql(name: str) -> str:
    """Return the named SQL statement with its transitive dependencies as common table expressions."""
    files, ctes = _files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_RE.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH RECURSIVE "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nFROM {name}"
    )
