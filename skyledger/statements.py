"""Load the reference SQL definitions stored alongside the jobs, written in DuckDB's dialect.

They define each job's expected output over views named after the input tables and are not tuned for scale.
A ``{{name}}`` placeholder in a file expands to the contents of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> set[str]:
    """Return the names of all statements, including shared fragments."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Return the SQL in ``name.sql`` with all placeholders expanded recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "\n" + load_statement(match[1]), template
    )
