"""Validate raw order lines and classify them as invalid, clean or in need of cleansing."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import casts
from starloom.functions.text import full_match
from starloom.operators.keyed import repeated_keys
from starloom.scaling import lookup, settle, spread
from starloom.schemas import ORDER_FIELDS

# Lowercase CSV header label for each field.
HEADER_TOKENS = {
    "order_id": "order id",
    "product": "product name",
    "quantity_ordered": "quantity ordered",
    "price_each": "price each",
    "order_date": "order date",
    "purchase_address": "purchase address",
}

# Patterns that quantity and price must match for a row to skip cleansing.
CLEAN_FORMATS = {
    "quantity_ordered": r"[1-9][0-9]*",
    "price_each": r"[0-9]+\.[0-9]{2}",
}

# Maximum field length, in characters, accepted by a strict load.
MAX_FIELD_LENGTH = 255

CASTS = {
    "order_id": casts.to_order_id,
    "quantity_ordered": casts.to_quantity,
    "price_each": casts.to_price,
    "order_date": casts.to_moment,
}
TYPED_COLUMNS = tuple(f"typed_{field}" for field in CASTS)
FREE_TEXT_FIELDS = ("product", "purchase_address")


def is_incomplete(required: Sequence[str] = ORDER_FIELDS) -> Column:
    """Check whether any required field is null. Empty strings do not count as missing."""
    return F.expr(" OR ".join(f"{field} IS NULL" for field in required))


def is_header(tokens: Mapping[str, str] = HEADER_TOKENS) -> Column:
    """Check whether any field equals its header label, as in a header row repeated mid-file."""
    # Compare lengths first to skip lowercasing for nearly all values.
    conditions = (
        F.expr(f"octet_length({field}) = {len(token.encode())}")
        & (F.lower(field) == token)
        for field, token in tokens.items()
    )
    return reduce(operator.or_, conditions)


def has_clean_formats(formats: Mapping[str, str] = CLEAN_FORMATS) -> Column:
    """Check whether every field fully matches its pattern."""
    return reduce(
        operator.and_,
        (full_match(field, pattern) for field, pattern in formats.items()),
    )


def reject_incomplete(
    df: DataFrame, required: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Return rows with a null in any required field."""
    return df.filter(is_incomplete(required))


def reject_header_rows(
    df: DataFrame, tokens: Mapping[str, str] = HEADER_TOKENS
) -> DataFrame:
    """Return rows identified as CSV headers."""
    return df.filter(is_header(tokens))


def check_formats(
    df: DataFrame, formats: Mapping[str, str] = CLEAN_FORMATS
) -> DataFrame:
    """Add a ``<field>_ok`` flag per field, true if it is non-null and fully matches its pattern."""
    return df.withColumns(
        {
            f"{field}_ok": F.coalesce(full_match(field, pattern), F.lit(False))
            for field, pattern in formats.items()
        }
    )


def trim_text(df: DataFrame, fields: Sequence[str] = FREE_TEXT_FIELDS) -> DataFrame:
    """Trim leading and trailing spaces from the fields, preserving other whitespace."""
    return df.withColumns({field: F.trim(field) for field in fields})


def _with_typed_columns(df: DataFrame) -> DataFrame:
    typed = df.withColumns(
        {f"typed_{field}": cast(field) for field, cast in CASTS.items()}
    )
    cast_failed = " OR ".join(
        f"({field} IS NOT NULL AND typed_{field} IS NULL)" for field in CASTS
    )
    return typed.withColumn("bad_cast", F.expr(cast_failed))


def replace_with_typed_columns(validated: DataFrame) -> DataFrame:
    """Replace raw string columns with their ``typed_<field>`` counterparts."""
    output_columns = (name for name in validated.columns if name not in TYPED_COLUMNS)
    return validated.selectExpr(
        *(f"typed_{c} AS {c}" if c in CASTS else c for c in output_columns)
    )


def cast_columns(df: DataFrame) -> DataFrame:
    """Cast order ID, quantity, price and date, flagging failures in ``bad_cast``."""
    return replace_with_typed_columns(_with_typed_columns(df))


def validate_rows(df: DataFrame) -> DataFrame:
    """Apply row-level checks, adding typed columns and a rejection ``reason`` (null if valid)."""
    reason = (
        F.when(is_incomplete(), "incomplete")
        .when(is_header(), "header")
        .when(F.col("bad_cast"), "bad_cast")
    )
    return _with_typed_columns(df).withColumn("reason", reason).drop("bad_cast")


def get_valid_orders(df: DataFrame) -> DataFrame:
    """Return rows that pass validation, cast to their target types."""
    # A filter would be pushed below the casts, and every value would then be parsed twice.
    valid_rows_expr = f"inline(CASE WHEN reason IS NULL THEN array(struct({', '.join(df.columns)})) END)"
    return replace_with_typed_columns(validate_rows(df)).selectExpr(valid_rows_expr)


def flag_strict_load_errors(records: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the reason a strict load would reject each record, if any.

    Incomplete rows, headers and duplicates are not errors because every load quarantines them.
    """
    max_length = F.greatest(*(F.length(field) for field in ORDER_FIELDS))
    error_type = (
        F.when(F.col("is_malformed"), "malformed")
        .when(max_length > MAX_FIELD_LENGTH, "too_long")
        .when(F.col("reason") == "bad_cast", "bad_cast")
    )
    return validate_rows(records).select(*records.columns, error_type.alias("fault"))


def route_rows(df: DataFrame) -> DataFrame:
    """Validate a batch and add each row's ``route``: ``invalid``, ``cleaned`` or ``for_cleaning``.

    A valid row is clean if its quantity and price match ``CLEAN_FORMATS`` and no other row, valid
    or not, has the same raw order ID.
    """
    duplicate_ids = settle(repeated_keys(df, ["order_id"]))
    route = (
        F.when(F.expr("reason IS NOT NULL"), "invalid")
        .when(F.expr("occurrences IS NULL") & has_clean_formats(), "cleaned")
        .otherwise("for_cleaning")
    )
    with_counts = lookup(spread(df), duplicate_ids, ["order_id"], "left")
    return validate_rows(with_counts).withColumn("route", route).drop("occurrences")
