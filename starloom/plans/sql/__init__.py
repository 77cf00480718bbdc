"""Reference DuckDB SQL that defines each query's expected result over the dataset's tables.

The statements favour readability over speed and share no logic with the Spark plans; the tests
compare the two. A ``{name}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from importlib.resources import files

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its placeholders into subqueries."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(lambda match: f"(\n{statement(match[1])})", sql)
