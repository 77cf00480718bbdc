"""Build and write the fact table and sales cube."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import store
from starloom.operators import cube, facts
from starloom.operators.normalize import split_address
from starloom.plans.workspace import clone_warehouse, create_empty_warehouse
from starloom.scaling import spread, together
from starloom.sources.dataset import read_table


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged orders as facts, using dimensions built from the same orders."""
    orders = read_table(spark, data_dir, "staged_orders")
    warehouse = create_empty_warehouse(spark)
    products, locations, _ = together(
        spark,
        lambda: store.merge_products(warehouse, orders),
        lambda: store.merge_locations(warehouse, split_address(orders)),
        lambda: store.quarantine_unplaceable(warehouse, orders),
    )
    batch = facts.build_fact(split_address(spread(orders)), products, locations)
    return warehouse.batch_facts.replace(batch)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pending facts, returning the row a load would keep for each sale."""
    return facts.one_per_sale(read_table(spark, data_dir, "pending_facts"))


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new pending facts to a copy of the stored fact table and return the inserted rows."""
    warehouse = clone_warehouse(spark, data_dir, "facts")
    return store.append_new_facts(
        warehouse, read_table(spark, data_dir, "pending_facts")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube of the stored facts and return it with totals sorted before their details."""
    cells = cube.sales_cube(read_table(spark, data_dir, "stored_facts"))
    return cube.sort_totals_first(create_empty_warehouse(spark).cube.replace(cells))


def refresh_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending facts, refresh the cube incrementally and return the affected cells."""
    warehouse = clone_warehouse(spark, data_dir, "facts")
    store.refresh_cube(warehouse)
    previous_cube = warehouse.cube.read()
    appended = store.append_new_facts(
        warehouse, read_table(spark, data_dir, "pending_facts")
    )
    store.refresh_cube(warehouse)
    return cube.get_affected_cells(previous_cube, appended)
