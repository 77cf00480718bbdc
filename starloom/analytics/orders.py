"""Data quality checks and profiling for typed orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.addresses import address_error_reason, is_placeable
from starloom.functions.measures import billed_total, row_count
from starloom.operators.keyed import repeated_keys
from starloom.operators.normalize import split_address
from starloom.operators.validation import FREE_TEXT_FIELDS, trim_text
from starloom.scaling import lookup, settle
from starloom.schemas import ADDRESS_PARTS, ORDER_FIELDS


def build_duplicate_report(orders: DataFrame) -> DataFrame:
    """Return distinct orders with flags for duplicates before and after normalization."""
    records = settle(orders.groupBy(*ORDER_FIELDS).agg(row_count("copies")))
    records = split_address(records).withColumn("trimmed_product", F.trim("product"))
    dedup_cols = [
        "order_id",
        "trimmed_product",
        "quantity_ordered",
        "price_each",
        "order_date",
    ]
    dedup_cols += ADDRESS_PARTS
    duplicate_keys = settle(repeated_keys(records, dedup_cols))
    return lookup(
        records, duplicate_keys, dedup_cols, "left", nulls_match=True
    ).selectExpr(
        *ORDER_FIELDS,
        "copies",
        "if(copies > 1, 'T', 'F') AS is_repeated",
        "if(copies > 1 OR occurrences > 1, 'T', 'F') AS is_repeated_normalized",
    )


def find_malformed_addresses(orders: DataFrame) -> DataFrame:
    """Find addresses that do not parse cleanly, with the error reason and the affected sales."""
    parsed = split_address(orders).withColumn("address", F.trim("purchase_address"))
    return (
        parsed.withColumns(
            {"problem": address_error_reason("address"), "is_placeable": is_placeable()}
        )
        .filter("problem IS NOT NULL")
        .groupBy("address", "problem", "is_placeable")
        .agg(row_count("order_lines"), billed_total())
    )


def find_case_variants(orders: DataFrame) -> DataFrame:
    """Find product names and addresses that appear with inconsistent casing."""
    return (
        trim_text(orders)
        .unpivot([], list(FREE_TEXT_FIELDS), "field_name", "spelling")
        .groupBy("field_name", "spelling")
        .agg(row_count("lines"))
        .groupBy("field_name", F.lower("spelling").alias("match_key"))
        .agg(
            row_count("spellings"),
            F.expr("sum(lines) AS order_lines"),
            F.expr("min(spelling) AS smallest_spelling"),
            F.expr("min((-lines AS rarity, spelling)).spelling AS commonest_spelling"),
        )
        .filter("spellings > 1")
    )


def compute_hourly_demand(orders: DataFrame) -> DataFrame:
    """Aggregate orders by city and hour of day, and flag each city's peak hour."""
    peak_window = Window.partitionBy("state_id", "city_key").orderBy(
        F.desc("order_lines"), "order_hour"
    )
    return (
        split_address(orders)
        .filter(is_placeable())
        .groupBy(
            F.upper("state").alias("state_id"),
            F.lower("city").alias("city_key"),
            F.hour("order_date").alias("order_hour"),
        )
        .agg(row_count("order_lines"), billed_total())
        .withColumn("is_peak", F.row_number().over(peak_window) == 1)
    )
