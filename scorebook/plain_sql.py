"""Load the plain DuckDB SQL for each query from ``sql/<name>.sql`` in its package.

A statement can include another from any package as a subquery with a ``{{name}}`` placeholder.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("**/sql/*.sql")}


def expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    """Return the named query as a self-contained SELECT over the input tables, with includes expanded."""
    return expand_includes(find_sql_files()[name].read_text(encoding="utf-8"))
