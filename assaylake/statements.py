"""Reference SQL for cross-checking query results on another engine.

Each statement is a DuckDB query in the ``sql`` folder next to the query's code, and reads views
named after the input tables. ``${name}`` expands to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for ``name``; approximations and models have none."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining the statements it references."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
