"""Streaming validation and deduplication of raw order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.casts import to_moment
from starloom.jobs.store import quarantine
from starloom.operators.cleansing import normalize_prices
from starloom.operators.keyed import filter_new_rows
from starloom.operators.validation import (
    is_incomplete,
    validate_rows,
    trim_text,
    replace_with_typed_columns,
)
from starloom.scaling import spread
from starloom.schemas import ORDER_FIELDS, RAW_ORDERS, SEQUENCED_ORDERS
from starloom.sources.table import Layout, Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import Schedule, start_stream


def accepted_lines(warehouse: Warehouse) -> Table:
    """Return the sink table for ``validate_lines``."""
    return warehouse.table("accepted_lines", SEQUENCED_ORDERS)


def validate_lines(
    warehouse: Warehouse, lines: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Cast, trim and append valid lines, and quarantine invalid ones with their raw text."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        validated_df = validate_rows(spread(batch_df)).persist()
        try:
            valid_df = trim_text(
                replace_with_typed_columns(validated_df.filter("reason IS NULL"))
            )
            accepted_lines(warehouse).append(valid_df, tag)
            quarantine(warehouse, validated_df.filter("reason IS NOT NULL"), tag)
        finally:
            validated_df.unpersist()

    return start_stream(lines, process_batch, schedule)


def unique_lines(warehouse: Warehouse) -> Table:
    """Return the sink table for ``drop_duplicate_lines``, partitioned by order quarter."""
    return warehouse.table(
        "unique_lines", RAW_ORDERS, Layout("order_quarter", _order_quarter)
    )


def drop_duplicate_lines(
    warehouse: Warehouse, lines: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate and append complete lines, no matter how late the duplicates arrive.

    Duplicates share an order date, so each batch is compared only with its quarters' partitions.
    """
    table = unique_lines(warehouse)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        existing_df = table.read_near(batch_df)
        table.append(
            filter_new_rows(batch_df.distinct(), existing_df, ORDER_FIELDS, batch_df),
            tag,
        )

    complete_df = normalize_prices(lines.filter(~is_incomplete()).select(*ORDER_FIELDS))
    return start_stream(complete_df, process_batch, schedule)


def _order_quarter() -> Column:
    order_ts = to_moment("order_date")
    return F.zeroifnull(F.year(order_ts) * 100 + F.quarter(order_ts))
