"""Query setup helpers: create an empty warehouse, clone the stored one, or read its hierarchies."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.hierarchy import Hierarchy, build_hierarchies
from starloom.scaling import new_folder
from starloom.sources.dataset import read_table, read_tables
from starloom.sources.table import Layout
from starloom.sources.warehouse import Warehouse

OUTPUT_DIR_CONF = "spark.starloom.output.dir"

log = logging.getLogger(__name__)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in a new directory, temporary unless ``OUTPUT_DIR_CONF`` is set."""
    output_dir = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not output_dir:
        return Warehouse(spark, new_folder(spark, "warehouse"))
    warehouse = Warehouse(spark, f"{output_dir}/{uuid.uuid4().hex}")
    log.info("tables are kept in %s", warehouse.folder)
    return warehouse


def clone_warehouse(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Create a warehouse with writable copies of the named stored tables from the dataset."""
    warehouse = create_empty_warehouse(spark)
    warehouse.restore(
        **{name: read_table(spark, data_dir, f"stored_{name}") for name in names}
    )
    return warehouse


def publish(df: DataFrame, name: str, layout: Layout | None = None) -> DataFrame:
    """Write a DataFrame as a table in a new warehouse and return the stored data."""
    table = create_empty_warehouse(df.sparkSession).table(name, dict(df.dtypes), layout)
    return table.replace(df)


def read_time_hierarchy(spark: SparkSession, data_dir: str) -> Hierarchy:
    """Read the dataset's time hierarchy."""
    return Hierarchy.of_time(read_table(spark, data_dir, "stored_periods"))


def read_location_hierarchy(spark: SparkSession, data_dir: str) -> Hierarchy:
    """Read the dataset's location hierarchy."""
    return Hierarchy.of_locations(read_table(spark, data_dir, "stored_locations"))


def read_star_schema(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Hierarchy, Hierarchy]:
    """Read the dataset's fact table and its time and location hierarchies."""
    facts, periods, locations = read_tables(
        spark, data_dir, "stored_facts", "stored_periods", "stored_locations"
    )
    return facts, *build_hierarchies(periods, locations)
