"""DuckDB SQL statements that compute each query's expected result from the input tables.

Each statement is stored in `sql/<query>.sql` and can include another statement with a `$name` reference.
"""

import re
from importlib.resources import files


def expected_sql(query: str) -> str:
    """Load a query's SQL statement with all references expanded."""
    return expand_sql_references(
        (files(__package__) / "sql" / f"{query}.sql").read_text(encoding="utf-8")
    )


def expand_sql_references(statement: str) -> str:
    """Recursively replace each `$name` reference with the named SQL statement."""
    return re.sub(r"\$([a-z_]+)", lambda match: expected_sql(match[1]), statement)
