"""Pricing reports."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import pricing
from starloom.sources.dataset import read_table, read_tables


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the staged orders, including price reversions."""
    return pricing.build_price_change_history(
        read_table(spark, data_dir, "staged_orders")
    )


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored version with its end date and the change from the previous price."""
    return pricing.build_price_validity_periods(
        read_table(spark, data_dir, "stored_products")
    )


def month_end_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the price list at the end of each stored month."""
    products, periods = read_tables(
        spark, data_dir, "stored_products", "stored_periods"
    )
    return pricing.build_month_end_price_list(products, periods)


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed and list prices for the staged orders, by product and month."""
    return pricing.compute_price_variance(
        *read_tables(spark, data_dir, "staged_orders", "stored_products")
    )


def version_misvaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error from valuing staged orders with versions based on first-seen prices."""
    return pricing.compute_version_valuation_error(
        read_table(spark, data_dir, "staged_orders")
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how corrections to historical versions would change the staged orders' value."""
    tables = read_tables(
        spark, data_dir, "staged_orders", "stored_products", "catalog_edits"
    )
    return pricing.compute_correction_impact(*tables)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order line quantity for each product."""
    return pricing.estimate_price_elasticity(
        read_table(spark, data_dir, "staged_orders")
    )
