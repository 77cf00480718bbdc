"""Data quality checks for the inputs and the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import intake, integrity, matching, orders, sketches
from starloom.sources.dataset import read_table, read_tables
from starloom.sources.warehouse import STAR_TABLES


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per ingested file to identify unreliable sources."""
    return intake.build_file_quality_scorecard(
        read_table(spark, data_dir, "landing_rows")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs shared by landing rows: exact duplicates, conflicting rows or both."""
    return intake.find_duplicate_keys(read_table(spark, data_dir, "landing_rows"))


def rekey_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's reassigned order IDs and how often they collide with other uploads."""
    return intake.find_rekey_collisions(read_table(spark, data_dir, "landing_rows"))


def late_rows_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order months in each upload and which of them receive late-arriving rows."""
    return intake.find_late_rows_by_upload(read_table(spark, data_dir, "landing_rows"))


def frequent_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent IDs, products and addresses in the landing rows, such as placeholder IDs."""
    landing = read_table(spark, data_dir, "landing_rows")
    return sketches.find_frequent_values(
        landing, ["order_id", "product", "purchase_address"]
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each distinct staged order has duplicates, before and after normalization."""
    return orders.build_duplicate_report(read_table(spark, data_dir, "staged_orders"))


def address_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged addresses that positional splitting misparses, with the affected sales."""
    return orders.find_malformed_addresses(read_table(spark, data_dir, "staged_orders"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged product names and addresses that differ only by case."""
    return orders.find_case_variants(read_table(spark, data_dir, "staged_orders"))


def suggest_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest stored product for each unmatched staged product name."""
    staged, products = read_tables(spark, data_dir, "staged_orders", "stored_products")
    return matching.suggest_product_matches(staged, products)


def repair_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest stored street for each malformed staged address."""
    staged, locations = read_tables(
        spark, data_dir, "staged_orders", "stored_locations"
    )
    return matching.repair_addresses(staged, locations)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity and versioning violations in the stored warehouse."""
    star_tables = read_tables(
        spark, data_dir, *(f"stored_{name}" for name in STAR_TABLES)
    )
    return integrity.find_violations(*star_tables)


def resent_sale_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales stored more than once with conflicting measures."""
    return integrity.find_resent_sale_conflicts(
        read_table(spark, data_dir, "stored_facts")
    )


def pending_fact_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of appending the pending facts, by day."""
    return integrity.preview_append(
        *read_tables(spark, data_dir, "pending_facts", "stored_facts")
    )
