"""Apply the dataset's catalog edits to a copy of the stored product dimension."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import catalog
from starloom.plans.workspace import clone_warehouse, create_empty_warehouse
from starloom.sources.dataset import read_table, read_tables


def change_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each price change by expiring the current version and inserting a new one."""
    edits = read_table(spark, data_dir, "catalog_edits")
    warehouse = clone_warehouse(spark, data_dir, "products")
    return catalog.apply_price_changes(warehouse, edits).versions


def add_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products with the next available keys, rejecting names that are already active."""
    edits = read_table(spark, data_dir, "catalog_edits")
    warehouse = clone_warehouse(spark, data_dir, "products")
    return catalog.apply_additions(warehouse, edits).versions


def correct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the prices of expired versions in place."""
    edits = read_table(spark, data_dir, "catalog_edits")
    warehouse = clone_warehouse(spark, data_dir, "products")
    return catalog.apply_corrections(warehouse, edits).versions


def apply_catalog_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply additions, price changes and corrections in sequence, each to the previous result."""
    edits = read_table(spark, data_dir, "catalog_edits")
    return catalog.apply_edits(
        clone_warehouse(spark, data_dir, "products"), edits
    ).versions


def catalog_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log whether each addition and price change succeeds, with the price before and after."""
    products, edits = read_tables(spark, data_dir, "stored_products", "catalog_edits")
    return catalog.log_edit_outcomes(create_empty_warehouse(spark), products, edits)
