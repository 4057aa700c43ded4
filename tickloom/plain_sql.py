"""Reference SQL statements that define the expected query results.

Each package stores them in its ``sql`` folder, in DuckDB's dialect, over views named after the
standard tables. They are not designed to scale; the tests compare the Spark jobs against them.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _find_sql_files() -> dict[str, Path]:
    root = Path(__file__).parent
    return {file.stem: file for file in root.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all statements, including those only used as includes."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load the statement ``name`` and expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(text: str) -> str:
    """Replace each ``{{name}}`` in ``text`` with the named statement in parentheses."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", text)
