"""Loader for the reference SQL definitions stored alongside the queries.

Each ``.sql`` file defines the expected result of the query with the same name, in unoptimized
DuckDB SQL. The tests compare every query against its definition. A ``$name`` placeholder expands
to the relation defined in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def read_sql_definition(name: str, folder: Path = _PACKAGE_DIR) -> str:
    """Find ``<name>.sql`` anywhere under ``folder`` and return it with placeholders expanded."""
    (path,) = folder.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{read_sql_definition(match[1])})", sql
    )


def list_sql_definitions(folder: Path = _PACKAGE_DIR) -> set[str]:
    """Return the names of all ``.sql`` definitions anywhere under ``folder``."""
    return {path.stem for path in folder.rglob("*.sql")}
