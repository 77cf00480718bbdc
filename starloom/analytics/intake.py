"""Data quality checks on uploaded files and landing rows, to catch bad sources before a load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import month_start
from starloom.functions.measures import billed_total, row_count
from starloom.operators import validation
from starloom.operators.cleansing import cleanse_orders
from starloom.operators.keyed import repeated_keys
from starloom.scaling import lookup, settle, spread
from starloom.schemas import ORDER_FIELDS


def validate_files_strict(
    files: DataFrame, records: DataFrame, key: str = "file_id"
) -> DataFrame:
    """Report whether each file passes strict load validation, along with its first bad record."""
    file_stats = (
        validation.flag_strict_load_errors(records)
        .groupBy(key, "fault")
        .agg(row_count("records"), F.expr("min(record_no) AS record_no"))
        .groupBy(key)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(records) FILTER (WHERE fault IS NOT NULL) AS faulty"),
            F.expr(
                "min((record_no, fault)) FILTER (WHERE fault IS NOT NULL) AS earliest"
            ),
        )
    )
    return (
        files.select(key)
        .join(file_stats, key, "left")
        .selectExpr(
            key,
            "coalesce(records, 0) AS records",
            "coalesce(faulty, 0) AS faulty_records",
            "earliest.record_no AS first_record_no",
            "earliest.fault AS first_fault",
            "faulty IS NULL AS is_loadable",
        )
    )


def build_file_quality_scorecard(landing: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, per file. A row can fail several checks."""
    checks = {
        "incomplete_rows": validation.is_incomplete(),
        "empty_rows": F.coalesce(*ORDER_FIELDS).isNull(),
        "header_rows": validation.is_header(),
        "odd_quantity_rows": F.expr(
            "quantity_ordered IS NOT NULL AND NOT quantity_ordered_ok"
        ),
        "odd_price_rows": F.expr("price_each IS NOT NULL AND NOT price_each_ok"),
        "padded_rows": F.expr(
            " OR ".join(f"{f} != trim({f})" for f in validation.FREE_TEXT_FIELDS)
        ),
    }
    return (
        validation.check_formats(landing)
        .groupBy("upload_no", "file_name")
        .agg(
            row_count("row_count"),
            *(F.count_if(cond).alias(n) for n, cond in checks.items()),
        )
    )


def find_duplicate_keys(landing: DataFrame) -> DataFrame:
    """Find duplicate raw order ids and classify their rows as identical, distinct or mixed."""
    duplicate_ids = settle(repeated_keys(landing, ["order_id"]))
    kind_sql = """CASE distinct_rows WHEN 1 THEN 'copies'
                                 WHEN row_count THEN 'shared_id'
                                 ELSE 'mixed' END"""
    return (
        lookup(landing, duplicate_ids, ["order_id"], "semi")
        .groupBy("order_id")
        .agg(
            row_count("row_count"),
            F.count_distinct(F.struct(*ORDER_FIELDS[1:])).alias("distinct_rows"),
            F.count_distinct("upload_no").alias("uploads"),
            F.min("src_seq").alias("first_src_seq"),
        )
        .withColumn("kind", F.expr(kind_sql))
    )


def find_rekey_collisions(landing: DataFrame) -> DataFrame:
    """List the ids generated by per-upload cleansing and their collisions with other uploads."""
    id_usage = (
        cleanse_orders(landing, batch_by=["upload_no"])
        .groupBy("order_id", "upload_no")
        .agg(
            row_count("lines"),
            F.expr("max(src_seq) FILTER (WHERE rekeyed) AS src_seq"),
            F.expr("max(source_order_id) FILTER (WHERE rekeyed) AS source_order_id"),
        )
    )
    # Each window partition has one row per upload, regardless of how many lines share the id.
    id_window = (
        Window.partitionBy("order_id")
        .orderBy("upload_no")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    first, second = (F.nth_value("upload_no", n).over(id_window) for n in (1, 2))
    return id_usage.select(
        "src_seq",
        "upload_no",
        "source_order_id",
        "order_id",
        (F.sum("lines").over(id_window) - F.col("lines")).alias("clashing_rows"),
        F.when(first == F.col("upload_no"), second)
        .otherwise(first)
        .alias("first_clash_upload"),
    ).filter("src_seq IS NOT NULL")


def find_late_rows_by_upload(landing: DataFrame) -> DataFrame:
    """Summarize uploads by order month, flagging months seen in an earlier upload as late."""
    return (
        validation.get_valid_orders(spread(landing.select("upload_no", *ORDER_FIELDS)))
        .groupBy("upload_no", month_start("order_date").alias("order_month"))
        .agg(row_count("order_lines"), billed_total())
        .withColumn(
            "first_upload_no",
            F.min("upload_no").over(Window.partitionBy("order_month")),
        )
        .withColumn("is_late", F.expr("upload_no > first_upload_no"))
    )
