"""Split the date and address of cleaned orders into component columns, without a shuffle."""

from pyspark.sql import DataFrame

from starloom.functions.addresses import address_columns, is_placeable
from starloom.functions.calendar import calendar_columns
from starloom.functions.text import piece
from starloom.operators.validation import trim_text
from starloom.schemas import NORMALIZED


def with_calendar_parts(df: DataFrame, timestamp_col: str = "order_date") -> DataFrame:
    """Add ``year``, ``halfyear``, ``quarter``, ``month`` and ``day`` as zero-padded strings."""
    return df.withColumns(calendar_columns(timestamp_col))


def split_address(df: DataFrame, address_col: str = "purchase_address") -> DataFrame:
    """Add ``street``, ``city``, ``state`` and ``zip_code``. Malformed addresses are not fixed."""
    return df.withColumns(address_columns(address_col))


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Add calendar columns to orders and replace the address with its components."""
    return split_address(with_calendar_parts(trim_text(orders, ["product"]))).select(
        *NORMALIZED
    )


def get_orders_without_location(orders: DataFrame) -> DataFrame:
    """Return orders that produce no fact row because their address resolves to no location."""
    return split_address(orders).filter(~is_placeable()).select(*orders.columns)


def with_fine_grained_parts(
    df: DataFrame,
    timestamp_col: str = "order_date",
    address_col: str = "purchase_address",
) -> DataFrame:
    """Add columns below the day and street grain: hour, minute, house number and street word."""
    trimmed = f"trim({address_col})"
    return df.selectExpr(
        "*",
        f"hour({timestamp_col}) AS order_hour",
        f"minute({timestamp_col}) AS order_minute",
        f"{piece(trimmed, ' ', 1)} AS house_number",
        f"{piece(trimmed, ' ', 2)} AS street_word",
    )
