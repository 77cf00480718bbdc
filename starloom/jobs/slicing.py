"""Queries and exports over a stored warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.analytics.rollups import FLAT_SALES_SCHEMA, flat_sales
from starloom.operators.cube import slice_cube
from starloom.operators.hierarchy import build_hierarchies, get_leaf_members
from starloom.scaling import scratch_scope
from starloom.sources.table import Layout
from starloom.sources.warehouse import Warehouse


def slice_warehouse(
    warehouse: Warehouse,
    time_node: str | None = None,
    location_node: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Return the cube cells for a product at or below the given hierarchy nodes.

    ``None`` disables a filter. If neither node is given, the result comes from the stored cube.
    With a time node, only the fact partitions for its quarters are read.
    """
    if time_node is None and location_node is None:
        cube = warehouse.cube.read()
        return (
            cube
            if product_id is None
            else cube.filter(F.col("product_id") == product_id)
        )
    days, streets = get_leaf_members(
        warehouse.periods.read(), time_node, warehouse.locations.read(), location_node
    )
    facts = warehouse.facts.read() if days is None else warehouse.facts.read_near(days)
    return slice_cube(facts, days, streets, product_id)


def export_flat_sales(warehouse: Warehouse) -> str:
    """Overwrite the denormalized sales table, partitioned by month, and return its path."""
    table = warehouse.table("flat_sales", FLAT_SALES_SCHEMA, Layout("month_id"))
    with scratch_scope(warehouse.spark):
        periods, locations = build_hierarchies(
            warehouse.periods.read(), warehouse.locations.read()
        )
        table.replace(
            flat_sales(
                warehouse.facts.read(), warehouse.products.read(), periods, locations
            )
        )
    return table.writes()[0].path
