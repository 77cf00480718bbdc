"""Ingest, deduplicate and validate uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import intake
from starloom.jobs import load
from starloom.operators import files
from starloom.plans.workspace import create_empty_warehouse, publish
from starloom.scaling import new_folder, spread
from starloom.schemas import FILES, ORDER_FIELDS
from starloom.sources.csv_files import parse_records, split_records
from starloom.sources.dataset import read_table
from starloom.sources.inbox import find_files, unpack_files, upload_folder


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded files from a folder into the landing table, flagging malformed records."""
    inbox = new_folder(spark, "inbox")
    uploads = unpack_files(read_table(spark, data_dir, "inbox_files"), inbox)
    folders = [upload_folder(inbox, upload_no) for upload_no in uploads]
    file_listing, paths, _ = find_files(spark, folders, new_folder(spark, "copies"))
    landing = load.land_files(
        create_empty_warehouse(spark), files.sequence_files(file_listing), paths
    )
    return landing.select("file_id", "record_no", *ORDER_FIELDS, "is_malformed")


def dedupe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each file as accepted or a duplicate of an earlier one, and write the accepted files."""
    file_statuses = files.dedupe_files(read_table(spark, data_dir, "inbox_files"))
    publish(file_statuses.filter("status = 'load'").select(*FILES), "accepted_files")
    return file_statuses


def strict_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file would pass an all-or-nothing load, with any rejection reason."""
    uploaded_files = read_table(spark, data_dir, "inbox_files")
    records = split_records(
        spread(uploaded_files.select("file_id", "csv_text")), "csv_text"
    )
    return intake.validate_files_strict(uploaded_files, parse_records(records))
