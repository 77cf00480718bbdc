"""Build, merge and lookup queries for the product, location and time dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs import store
from starloom.operators import locations, periods, prices, products
from starloom.operators.normalize import split_address
from starloom.plans.workspace import clone_warehouse, create_empty_warehouse, publish
from starloom.scaling import together
from starloom.sources.dataset import read_table, read_tables


def first_seen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest order date for each product and price in the staged orders."""
    return products.get_first_seen_prices(read_table(spark, data_dir, "staged_orders"))


def next_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available version and product numbers in the stored product dimension."""
    return products.get_next_keys(read_table(spark, data_dir, "stored_products"))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one version per staged product and price, effective from its first sale."""
    orders = read_table(spark, data_dir, "staged_orders")
    return publish(products.build_product_dimension(orders), "batch_products")


def product_dimension_every_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a version for every price change in the staged orders, including price reversions."""
    orders = read_table(spark, data_dir, "staged_orders")
    return publish(
        products.build_product_dimension(orders, every_change=True), "batch_products"
    )


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged states, zip codes, cities and streets, quarantining malformed addresses."""
    orders = read_table(spark, data_dir, "staged_orders")
    warehouse = create_empty_warehouse(spark)
    members, _ = together(
        spark,
        lambda: warehouse.locations.replace(
            locations.location_dimension(split_address(orders))
        ),
        lambda: store.quarantine_unplaceable(warehouse, orders),
    )
    return members


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the years, half-years, quarters, months and days of the staged orders."""
    orders = read_table(spark, data_dir, "staged_orders")
    return publish(periods.build_time_dimension(orders), "batch_periods")


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged orders' prices into a copy of the stored product history."""
    warehouse = clone_warehouse(spark, data_dir, "products")
    return store.merge_products(warehouse, read_table(spark, data_dir, "staged_orders"))


def merge_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the staged orders' new members to a copy of the stored location hierarchy."""
    orders = read_table(spark, data_dir, "staged_orders")
    warehouse = clone_warehouse(spark, data_dir, "locations")
    stored = warehouse.locations.read()
    new_members, _ = together(
        spark,
        lambda: store.merge_locations(warehouse, split_address(orders)),
        lambda: store.quarantine_unplaceable(warehouse, orders),
    )
    return _union_with_new_flag(stored, new_members)


def append_missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the staged orders' new members to a copy of the stored time hierarchy."""
    warehouse = clone_warehouse(spark, data_dir, "periods")
    stored = warehouse.periods.read()
    new_members = store.merge_periods(
        warehouse, read_table(spark, data_dir, "staged_orders")
    )
    return _union_with_new_flag(stored, new_members)


def lookup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders that match a stored product, with its ID and stored name."""
    orders, stored = read_tables(spark, data_dir, "staged_orders", "stored_products")
    return products.lookup_product(
        orders.select("order_id", "product", "order_date"), stored
    )


def lookup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders whose address matches a stored street, with its location ID."""
    orders, stored = read_tables(spark, data_dir, "staged_orders", "stored_locations")
    matched = locations.lookup_location(split_address(orders), stored)
    return matched.select("order_id", "order_date", "purchase_address", "location_id")


def asof_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each staged order using the stored product version effective at its order date."""
    priced_orders = prices.asof_price(
        *read_tables(spark, data_dir, "staged_orders", "stored_products")
    )
    order_columns = (
        "order_id",
        "product_id",
        "order_date",
        "quantity_ordered",
        "price_each",
    )
    return priced_orders.select(
        *order_columns, "product_key", "list_price", "total_sales"
    )


def _union_with_new_flag(stored: DataFrame, new_members: DataFrame) -> DataFrame:
    return stored.withColumn("is_new", F.lit(False)).union(
        new_members.withColumn("is_new", F.lit(True))
    )
