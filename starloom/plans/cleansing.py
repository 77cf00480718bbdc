"""Individual cleansing steps that transform raw landing rows into normalized orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.casts import to_moment
from starloom.jobs import load
from starloom.operators import cleansing, normalize, validation
from starloom.plans.workspace import create_empty_warehouse, publish
from starloom.scaling import number_rows, spread
from starloom.schemas import ADDRESS_PARTS, CALENDAR_PARTS, ORDERS, SEQUENCED_RAW_ORDERS
from starloom.sources.dataset import read_table


def reject_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing rows with a null in any of the six order fields."""
    return validation.reject_incomplete(read_table(spark, data_dir, "landing_rows"))


def reject_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing rows identified as CSV headers."""
    return validation.reject_header_rows(read_table(spark, data_dir, "landing_rows"))


def check_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landing row's quantity and price match the expected formats."""
    checked = validation.check_formats(read_table(spark, data_dir, "landing_rows"))
    return checked.select("src_seq", "quantity_ordered_ok", "price_each_ok")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order date with its parsed timestamp, or null if parsing fails."""
    landing = read_table(spark, data_dir, "landing_rows")
    return landing.select(
        "src_seq", "order_date", to_moment("order_date").alias("ordered_at")
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each landing row's order ID, quantity, price and date, flagging failures."""
    typed = validation.cast_columns(spread(read_table(spark, data_dir, "landing_rows")))
    return typed.select("src_seq", *validation.CASTS, "bad_cast")


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landing rows as invalid, clean or in need of cleansing, and return each row's route."""
    landing = read_table(spark, data_dir, "landing_rows")
    invalid, clean, for_cleaning = load.stage_routed_rows(
        create_empty_warehouse(spark), landing
    )
    return (
        invalid.selectExpr("src_seq", "'invalid' AS route", "reason")
        .union(clean.selectExpr("src_seq", "'cleaned'", "NULL"))
        .union(for_cleaning.selectExpr("src_seq", "'for_cleaning'", "NULL"))
    )


def canonical_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each landing row's price string to the form used for deduplication."""
    landing = read_table(spark, data_dir, "landing_rows")
    return cleansing.normalize_prices(landing).select("src_seq", "price_each")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each staged order's product and address."""
    return validation.trim_text(read_table(spark, data_dir, "staged_orders"))


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landing rows, returning each row's first sequence number and occurrence count."""
    landing = read_table(spark, data_dir, "landing_rows")
    deduplicated = cleansing.deduplicate_with_counts(
        cleansing.normalize_prices(landing)
    )
    return deduplicated.select(*SEQUENCED_RAW_ORDERS, "copies")


def quarantine_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative row per group of duplicates among the valid landing rows."""
    lines = cleansing.validate_and_deduplicate(
        read_table(spark, data_dir, "landing_rows")
    )
    return cleansing.get_rejected_lines(lines).filter("reason = 'duplicate'")


def promote_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders that keep their source order ID."""
    cleaned = cleansing.cleanse_orders(read_table(spark, data_dir, "landing_rows"))
    return cleaned.filter("NOT rekeyed").select("src_seq", *ORDERS)


def rekey_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and new order IDs of rows rekeyed because of an ID collision."""
    cleaned = cleansing.cleanse_orders(read_table(spark, data_dir, "landing_rows"))
    return cleaned.filter("rekeyed").select("src_seq", "source_order_id", "order_id")


def cleanse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse landing rows into the staging and quarantine tables, and return the staged rows."""
    return load.stage_landing(
        create_empty_warehouse(spark), read_table(spark, data_dir, "landing_rows")
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all invalid landing rows and one row per duplicate group, with rejection reasons."""
    lines = cleansing.validate_and_deduplicate(
        read_table(spark, data_dir, "landing_rows")
    )
    return publish(cleansing.get_rejected_lines(lines), "invalid")


def write_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a typed staging table with each upload in order, and return its final contents."""
    landing = read_table(spark, data_dir, "landing_rows")
    schema = {"src_seq": "bigint", "upload_no": "int"} | ORDERS
    staging_table = create_empty_warehouse(spark).table("typed_upload", schema)
    staging_table.create()
    for (upload_no,) in sorted(landing.select("upload_no").distinct().collect()):
        upload = landing.filter(F.col("upload_no") == upload_no)
        staging_table.replace(validation.cast_columns(spread(upload)))
    return staging_table.read()


def global_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number landing rows consecutively by arrival and by product, avoiding a single-task sort."""
    landing = read_table(spark, data_dir, "landing_rows").select("src_seq", "product")
    by_product = number_rows(landing, ["product", "src_seq"], "product_order_no").drop(
        "product"
    )
    numbered = number_rows(by_product, ["src_seq"], "arrival_no")
    return numbered.select("src_seq", "arrival_no", "product_order_no")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each staged order's year, half-year, quarter, month and day."""
    parts = normalize.with_calendar_parts(read_table(spark, data_dir, "staged_orders"))
    return parts.select("order_id", "order_date", *CALENDAR_PARTS)


def split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each staged order's address into street, city, state and zip code."""
    parts = normalize.split_address(read_table(spark, data_dir, "staged_orders"))
    return parts.select("order_id", "purchase_address", *ADDRESS_PARTS)


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged orders with derived calendar and address columns."""
    orders = spread(read_table(spark, data_dir, "staged_orders"))
    return create_empty_warehouse(spark).normalized.replace(
        normalize.normalize_orders(orders)
    )


def fine_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each staged order's hour, minute, house number and first word of the street name."""
    orders = read_table(spark, data_dir, "staged_orders")
    return normalize.with_fine_grained_parts(
        orders.select("order_id", "order_date", "purchase_address")
    )
