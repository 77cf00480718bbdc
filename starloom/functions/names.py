"""Helpers for quoting column names and avoiding collisions with the caller's columns."""

from pyspark.sql import DataFrame


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name for use in SQL or ``col``."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until no DataFrame has that column, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
