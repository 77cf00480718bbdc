"""Sales reports and models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import (
    baskets,
    forecast,
    orders,
    rollups,
    segments,
    sketches,
    trends,
)
from starloom.plans.workspace import (
    publish,
    read_location_hierarchy,
    read_star_schema,
    read_time_hierarchy,
)
from starloom.sources.dataset import read_table
from starloom.sources.table import Layout

log = logging.getLogger(__name__)


def time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by day, month, quarter, half-year and year."""
    facts = read_table(spark, data_dir, "stored_facts")
    return rollups.build_time_rollup(facts, read_time_hierarchy(spark, data_dir))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by street, city, zip code and state, with each member's share of its parent."""
    facts = read_table(spark, data_dir, "stored_facts")
    return rollups.build_location_rollup(
        facts, read_location_hierarchy(spark, data_dir)
    )


def cube_at_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales cube by product, month and state, including all subtotals."""
    return rollups.build_multi_grain_cube(*read_star_schema(spark, data_dir))


def node_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales total for each pair of non-leaf time and location nodes."""
    return publish(
        rollups.node_pair_totals(*read_star_schema(spark, data_dir)), "node_pair_totals"
    )


def export_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized table for reporting tools, partitioned by month."""
    facts, time_hierarchy, location_hierarchy = read_star_schema(spark, data_dir)
    denormalized = rollups.flat_sales(
        facts,
        read_table(spark, data_dir, "stored_products"),
        time_hierarchy,
        location_hierarchy,
    )
    return publish(denormalized, "flat_sales", Layout("month_id"))


def best_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products for each state and quarter."""
    return trends.rank_top_products_by_state(*read_star_schema(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date sales by state."""
    return trends.compute_monthly_growth(*read_star_schema(spark, data_dir))


def quarterly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales by product and year into one column per quarter."""
    facts = read_table(spark, data_dir, "stored_facts")
    return trends.pivot_by_quarter(facts, read_time_hierarchy(spark, data_dir))


def days_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days with no sales in each state."""
    facts = read_table(spark, data_dir, "stored_facts")
    return trends.find_sales_gaps(facts, read_location_hierarchy(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged orders by city and hour of day, flagging each city's peak hour."""
    return orders.compute_hourly_demand(read_table(spark, data_dir, "staged_orders"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in the landing table that contain each product pair."""
    return baskets.count_product_pairs(read_table(spark, data_dir, "landing_rows"))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address counts per product for each month, quarter, half-year and year."""
    facts = read_table(spark, data_dir, "stored_facts")
    return sketches.estimate_distinct_addresses(
        facts, read_time_hierarchy(spark, data_dir)
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order line values, per state and overall."""
    facts = read_table(spark, data_dir, "stored_facts")
    return sketches.estimate_line_value_quantiles(
        facts, read_location_hierarchy(spark, data_dir)
    )


def forecast_state_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each state's unit forecast, holding out the last three months, and report errors."""
    backtest = forecast.backtest_state_units(*read_star_schema(spark, data_dir))
    errors = publish(forecast.forecast_errors(backtest), "forecast_errors")
    log.info("forecast errors: %s", errors.first().asDict())
    return backtest


def segment_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zip codes into four segments by purchase pattern, and write the centroids."""
    facts = read_table(spark, data_dir, "stored_facts")
    segmentation = segments.segment_zip_codes(
        facts, read_location_hierarchy(spark, data_dir)
    )
    publish(segmentation.centres, "segment_centres")
    return segmentation.zips
