"""Load the reference ``.sql`` files that define the expected query results.

A ``$name`` placeholder includes the file of that name as a subquery. Shared files read tables such as
``sessions`` and ``hits``, which the including file defines in a ``WITH`` clause.
"""

from __future__ import annotations

import functools
from pathlib import Path
from string import Template


@functools.cache
def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def resolve_sql_includes(statement: str) -> str:
    """Recursively expand ``$name`` placeholders into subqueries."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load_query_sql(name)})" for name in template.get_identifiers()}
    )


def load_query_sql(name: str) -> str:
    """Load a query's DuckDB SQL with all includes resolved. Table names match those in ``DataFolder``."""
    return resolve_sql_includes(sql_files()[name].read_text(encoding="utf-8"))
