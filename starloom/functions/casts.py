"""Casts from raw order strings to typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName, full_match, piece

# Accepted format of each typed order field, after trimming.
ORDER_ID_PATTERN = r"[+-]?[0-9]{1,18}"
QUANTITY_PATTERN = r"[+-]?[0-9]+"
PRICE_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)"
TIMESTAMP_PATTERN = (
    r"(\d\d?)/(\d\d?)/((?!0000)\d{4}|\d\d)((?: \d\d?:\d\d?(?::\d\d?)?)?)"
)

# Prices in this format are compared by value during deduplication.
PLAIN_PRICE_PATTERN = r"[0-9]+(\.[0-9]{1,2})?"

# Two-digit years below the pivot are 20xx, the others 19xx.
CENTURY_PIVOT = 70


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(text)
    return F.when(full_match(trimmed, pattern), trimmed.try_cast(data_type))


def to_order_id(text: ColumnOrName) -> Column:
    """Parse a signed integer of up to 18 digits."""
    return _cast_if_matches(text, ORDER_ID_PATTERN, "bigint")


def to_quantity(text: ColumnOrName) -> Column:
    """Parse a signed 32-bit integer."""
    return _cast_if_matches(text, QUANTITY_PATTERN, "int")


def to_price(text: ColumnOrName) -> Column:
    """Parse a signed decimal with no exponent, rounding half away from zero to cents."""
    return _cast_if_matches(text, PRICE_PATTERN, "decimal(10,2)")


def to_moment(text: ColumnOrName, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse ``month/day/year`` with an optional ``hour:minute[:second]`` as ``timestamp_ntz``.

    The string is reordered to year-first format and cast, because Spark's date patterns put every
    two-digit year in the 2000s.
    """
    trimmed = F.trim(text)
    year = F.substring_index(F.substring_index(trimmed, " ", 1), "/", -1)
    century = (
        F.when(F.length(year) == 4, "")
        .when(year < f"{pivot:02d}", "20")
        .otherwise("19")
    )
    year_first = F.concat(
        century, F.regexp_replace(trimmed, TIMESTAMP_PATTERN, "$3-$1-$2$4")
    )
    return F.when(
        full_match(trimmed, TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def canonical_price(name: str) -> Column:
    """Normalize a price string of any length to two decimals, e.g. ``0600`` to ``600.00``.

    Values that do not match ``PLAIN_PRICE_PATTERN`` are returned unchanged.
    """
    integer_part = F.expr(f"trim(LEADING '0' FROM {piece(name, '.', 1)})")
    cents = F.expr(f"rpad({piece(name, '.', 2)}, 2, '0')")
    normalized = F.concat_ws(
        ".", F.when(integer_part == "", "0").otherwise(integer_part), cents
    )
    return F.when(full_match(name, PLAIN_PRICE_PATTERN), normalized).otherwise(
        F.col(name)
    )
