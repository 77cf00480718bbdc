"""Surrogate keys of the product dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys consist of a prefix and a number zero-padded to at least four digits.
VERSION_PREFIX = "PK_"
PRODUCT_PREFIX = "PID_"


def format_key(prefix: str, number: Column) -> Column:
    """Format a number as a surrogate key. Numbers longer than four digits are not truncated."""
    return F.format_string(f"{prefix}%04d", number)


def key_number(key: str) -> Column:
    """Extract a key's numeric suffix for sorting, so that ``PK_10000`` follows ``PK_9999``."""
    return F.expr(f"try_cast(substring_index({key}, '_', -1) AS bigint)")
