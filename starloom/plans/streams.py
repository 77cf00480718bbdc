"""Queries that replay dataset tables through the streaming jobs, with a mid-stream restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.calendar import day_of
from starloom.plans.workspace import clone_warehouse, create_empty_warehouse
from starloom.sources.dataset import read_table, read_tables
from starloom.streaming import lines, prices, sales
from starloom.streaming.runner import replay


def stream_validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed landing rows and return the union of rejected and typed valid rows."""
    landing = read_table(spark, data_dir, "landing_rows")
    warehouse = create_empty_warehouse(spark)
    replay(landing, partial(lines.validate_lines, warehouse))
    rejected = warehouse.quarantine.read().select("src_seq", "reason")
    return rejected.unionByName(
        lines.accepted_lines(warehouse).read(), allowMissingColumns=True
    )


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complete order lines in the landing stream."""
    landing = read_table(spark, data_dir, "landing_rows")
    warehouse = create_empty_warehouse(spark)
    replay(landing, partial(lines.drop_duplicate_lines, warehouse))
    return lines.unique_lines(warehouse).read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales per product from the stream of staged orders."""
    orders, products = read_tables(spark, data_dir, "staged_orders", "stored_products")
    warehouse = create_empty_warehouse(spark)
    replay(orders, partial(sales.track_daily_revenue, warehouse, products))
    totals = sales.daily_revenue(warehouse).read()
    return totals.select(day_of("time_id").alias("order_day"), "*").drop("time_id")


def stream_first_seen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the first and last sale per product and price from the stream of staged orders."""
    orders = read_table(spark, data_dir, "staged_orders")
    warehouse = create_empty_warehouse(spark)
    replay(orders, partial(prices.track_sightings, warehouse))
    return prices.with_active_status(prices.price_sightings(warehouse).read())


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current price list from a stream of out-of-order price changes."""
    edits, products = read_tables(spark, data_dir, "catalog_edits", "stored_products")
    warehouse = create_empty_warehouse(spark)
    prices.initialize_price_list(warehouse, products)
    replay(edits, partial(prices.track_price_changes, warehouse))
    return prices.current_prices(warehouse).read().drop("requested_at")


def stream_fact_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream of pending facts and refresh the product-by-day cube."""
    warehouse = clone_warehouse(spark, data_dir, "facts")
    replay(
        read_table(spark, data_dir, "pending_facts"),
        partial(sales.append_facts, warehouse),
    )
    sales.refresh_product_day_cube(warehouse)
    return sales.product_day_cube(warehouse).read()
