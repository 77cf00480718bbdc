"""Positional parsing of ``street, city, ST zip`` addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import match_key, full_match, piece

# The state and zip code must match these patterns for an address to get a location id.
STATE_PATTERN = "[A-Za-z]+"
ZIP_PATTERN = "[0-9]+"


def address_columns(address: str) -> dict[str, Column]:
    """Extract street, city, state and zip code by position. Missing parts are empty strings."""
    street, city, state_zip = (
        piece(f"trim({address})", ",", position) for position in (1, 2, 3)
    )
    return {
        "street": F.expr(street),
        "city": F.expr(f"ltrim({city})"),
        "state": F.expr(piece(state_zip, " ", 2)),
        "zip_code": F.expr(piece(state_zip, " ", 3)),
    }


def is_placeable() -> Column:
    """Check whether a parsed address can be mapped to the location hierarchy."""
    return full_match("state", STATE_PATTERN) & full_match("zip_code", ZIP_PATTERN)


def address_key() -> Column:
    """Build the normalized join key that matches a parsed address to street names."""
    return match_key(F.expr("concat(street, ', ', city, ', ', state, ' ', zip_code)"))


def address_error_reason(address: str) -> Column:
    """Return the first reason an address fails to parse, or null if it is valid."""
    comma_count = F.regexp_count(address, F.lit(","))
    return (
        F.when(comma_count < 2, "too_few_commas")
        .when(comma_count > 2, "too_many_commas")
        .when(~full_match("state", STATE_PATTERN), "bad_state")
        .when(~full_match("zip_code", ZIP_PATTERN), "bad_zip")
        .when(F.expr("street = '' OR city = ''"), "empty_piece")
    )
