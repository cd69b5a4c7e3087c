"""Reference SQL for validating query results against DuckDB.

Each statement is stored in the ``sql`` directory next to its query. A ``$name`` placeholder
expands to the statement of that name as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def sql_for(name: str) -> str:
    """Return the fully expanded SQL statement, which reads views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"({sql_for(ref)})" for ref in template.get_identifiers()}
    )
