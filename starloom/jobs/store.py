"""Idempotent writes to the persistent warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.cube import sales_cube
from starloom.operators.facts import unstored_facts
from starloom.operators.keyed import get_distinct_new_rows
from starloom.operators.locations import (
    highest_id_numbers,
    location_dimension,
    get_new_locations,
)
from starloom.operators.normalize import get_orders_without_location
from starloom.operators.periods import build_time_dimension
from starloom.operators.products import merge_product_versions, build_product_dimension
from starloom.scaling import scratch_scope, settle, sparse_lookup, together
from starloom.schemas import QUARANTINE, Schema
from starloom.sources.warehouse import Warehouse


def merge_products(
    warehouse: Warehouse, orders: DataFrame, tag: str = "", every_change: bool = False
) -> DataFrame:
    """Merge order prices into the product history and return the full dimension."""
    table = warehouse.products
    if table.is_blank():
        return table.replace(build_product_dimension(orders, every_change), tag)
    return table.replace(
        merge_product_versions(table.read(), orders, every_change), tag
    )


def merge_locations(
    warehouse: Warehouse, normalized: DataFrame, tag: str = ""
) -> DataFrame:
    """Append new location dimension members from the orders and return the appended rows."""
    table = warehouse.locations
    if table.is_blank() and warehouse.facts.is_blank():
        return table.append(location_dimension(normalized), tag)
    members, _ = together(
        warehouse.spark,
        lambda: location_dimension(normalized),
        lambda: warehouse.ids_in_facts.catch_up(warehouse.facts, highest_id_numbers),
    )
    return table.append(
        get_new_locations(members, table.read(), warehouse.ids_in_facts.read()), tag
    )


def merge_periods(warehouse: Warehouse, orders: DataFrame, tag: str = "") -> DataFrame:
    """Append new time dimension members from the orders and return the appended rows."""
    table = warehouse.periods
    return table.append(
        get_distinct_new_rows(build_time_dimension(orders), table.read(), ["time_id"]),
        tag,
    )


def append_new_facts(
    warehouse: Warehouse, facts: DataFrame, tag: str = ""
) -> DataFrame:
    """Append one fact per sale, skipping those already stored, and return the appended rows.

    A changed measure counts as a new fact. Only the quarters present in the batch are read.
    """
    with scratch_scope(warehouse.spark):
        return warehouse.facts.append(
            unstored_facts(facts, warehouse.facts.read_near(facts)), tag
        )


def refresh_cube(warehouse: Warehouse) -> None:
    """Build the full cube on the first run, then refresh it incrementally from new facts."""
    warehouse.cube.catch_up(warehouse.facts, sales_cube)


def add_missing_columns(rows: DataFrame, schema: Schema, **defaults: str) -> DataFrame:
    """Add missing schema columns, filled with their SQL expression in ``defaults`` or null."""
    missing_cols = (name for name in schema if name not in rows.columns)
    return rows.selectExpr(
        "*", *(f"{defaults.get(name, 'NULL')} AS {name}" for name in missing_cols)
    )


def replace_invalid(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Overwrite the invalid table with the latest batch's rejected rows, each with a ``reason``.

    Missing columns are null, except ``copies``, which defaults to 1.
    """
    return warehouse.invalid.replace(add_missing_columns(rows, QUARANTINE, copies="1"))


def quarantine(warehouse: Warehouse, rows: DataFrame, tag: str) -> DataFrame:
    """Append rows with a ``reason`` to the quarantine table, once per tag.

    Missing columns are null, except ``copies``, which defaults to 1.
    """
    return warehouse.quarantine.append(
        add_missing_columns(rows, QUARANTINE, copies="1"), tag
    )


def quarantine_tag(kind: str, load: str = "") -> str:
    """Return the write tag for one kind of quarantined row in a load."""
    return f"{kind}_{load}"


def quarantine_unplaceable(
    warehouse: Warehouse, orders: DataFrame, load: str = ""
) -> DataFrame:
    """Quarantine orders with no resolvable location, using the raw landing rows if available."""
    rejected = get_orders_without_location(orders)
    if not warehouse.landing.is_blank():
        rejected_keys = settle(rejected.select("src_seq"))
        rejected = sparse_lookup(
            warehouse.landing.read(), rejected_keys, ["src_seq"], "semi"
        )
    rejected = rejected.withColumn("reason", F.lit("unplaceable"))
    return quarantine(warehouse, rejected, quarantine_tag("unplaceable", load))
