"""Independent reference implementations of the queries in DuckDB SQL.

Each statement is stored in a ``sql`` directory next to the code it describes, and the tests compare their
results. A file's ``-- uses:`` line lists the other statements that it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {
        path.stem: path
        for root_dir in (_PACKAGE_DIR, *extra_dirs)
        for path in root_dir.glob("*/sql/*.sql")
    }


def render_sql(template: str) -> str:
    """Replace each ``{name}`` placeholder in a SQL template with the statement of that name."""
    return re.sub(r"\{(\w+)\}", lambda match: statement(match[1]), template)


def statement(name: str, *extra_dirs: Path) -> str:
    """Build a runnable query over the source tables, with the named statement and its dependencies as CTEs."""
    paths = find_statement_files(*extra_dirs)
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = paths[cte_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
