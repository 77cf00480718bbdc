"""Dataset readers. A dataset is a directory with one ``<name>.parquet`` table per input type."""

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas

TABLES = {
    "inbox_files": schemas.INBOX_FILES,
    "landing_rows": schemas.LANDING_ROWS,
    "staged_orders": schemas.ORDERS,
    "pending_facts": schemas.FACTS,
    "stored_facts": schemas.FACTS,
    "stored_products": schemas.PRODUCTS,
    "stored_locations": schemas.LOCATIONS,
    "stored_periods": schemas.PERIODS,
    "catalog_edits": schemas.CATALOG_EDITS,
    "slice_requests": schemas.SLICE_REQUESTS,
    "member_requests": schemas.MEMBER_REQUESTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(schemas.ddl(TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named dataset tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
