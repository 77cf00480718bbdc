"""Streaming price tracking from orders and catalog edits, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.measures import row_count
from starloom.functions.text import match_key
from starloom.operators.catalog import validate_price_changes, get_active_prices
from starloom.scaling import lookup, settle, together
from starloom.sources.table import AggregateTable
from starloom.sources.warehouse import Warehouse
from starloom.streaming.runner import Schedule, start_stream

_LATEST_EDIT = {
    name: f"max((requested_at, last_edit_id, price_each)).{name}"
    for name in ("price_each", "last_edit_id", "requested_at")
}


def price_sightings(warehouse: Warehouse) -> AggregateTable:
    """Return the aggregate table maintained by ``track_sightings``."""
    schema = {
        "name_key": "string",
        "price_each": "decimal(10,2)",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "order_lines": "bigint",
    }
    merge_exprs = {
        "first_seen": "min(first_seen)",
        "last_seen": "max(last_seen)",
        "order_lines": "sum(order_lines)",
    }
    return warehouse.totals("price_sightings", schema, merge_exprs)


def track_sightings(
    warehouse: Warehouse, orders: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Track the first and last order timestamps and the line count per product and price."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        updates_df = batch_df.groupBy(
            match_key("product").alias("name_key"), "price_each"
        ).agg(
            F.min("order_date").alias("first_seen"),
            F.max("order_date").alias("last_seen"),
            row_count("order_lines"),
        )
        price_sightings(warehouse).upsert(updates_df, tag)

    return start_stream(orders, process_batch, schedule)


def with_active_status(prices_df: DataFrame) -> DataFrame:
    """Add ``active_status``, derived at read time because any late order can change it."""
    latest_df = prices_df.groupBy("name_key").agg(
        F.expr("max((first_seen, price_each)) AS newest")
    )
    return lookup(prices_df, settle(latest_df), ["name_key"]).selectExpr(
        *prices_df.columns,
        "if((first_seen, price_each) = newest, 'Y', 'N') AS active_status",
    )


def current_prices(warehouse: Warehouse) -> AggregateTable:
    """Return the aggregate table maintained by ``track_price_changes``."""
    schema = {
        "name_key": "string",
        "product_id": "string",
        "price_each": "decimal(10,2)",
        "last_edit_id": "bigint",
        "edit_count": "bigint",
        "requested_at": "timestamp_ntz",
    }
    merge_exprs = _LATEST_EDIT | {"edit_count": "sum(edit_count)"}
    return warehouse.totals("current_prices", schema, merge_exprs)


def initialize_price_list(warehouse: Warehouse, products: DataFrame) -> None:
    """Seed the current prices from the active product versions, unless already initialized."""
    table = current_prices(warehouse)
    if table.is_blank():
        edit_defaults = (
            "NULL AS last_edit_id",
            "0 AS edit_count",
            "NULL AS requested_at",
        )
        table.replace(get_active_prices(products).selectExpr("*", *edit_defaults))


def track_price_changes(
    warehouse: Warehouse, edits: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Upsert changes into the initialized price list. Older edits never overwrite newer ones."""
    table = current_prices(warehouse)
    latest_edit_aggs = [F.expr(sql).alias(name) for name, sql in _LATEST_EDIT.items()]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # The set of product names never changes, so reading the first write is enough.
        products_df = table.read_writes(table.writes()[:1]).select(
            "name_key", "product_id"
        )
        changes_df = validate_price_changes(batch_df, products_df)
        latest_df = (
            changes_df.filter("reason IS NULL")
            .withColumnRenamed("edit_id", "last_edit_id")
            .groupBy("name_key", "product_id")
            .agg(*latest_edit_aggs, row_count("edit_count"))
        )
        together(
            warehouse.spark,
            lambda: table.upsert(latest_df, tag),
            lambda: warehouse.rejected_edits.append(
                changes_df.filter("reason IS NOT NULL"), tag
            ),
        )

    return start_stream(edits, process_batch, schedule)
