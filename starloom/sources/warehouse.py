"""The tables of a sales warehouse, stored under one root directory."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom import filesystem, schemas
from starloom.functions.calendar import quarter_code
from starloom.scaling import together
from starloom.sources.table import Layout, Table, AggregateTable

STAR_TABLES = ("products", "locations", "periods", "facts")
# Truncate "cleaned" first so that a partially cleared batch cannot be resumed.
BATCH_TABLES = (
    "cleaned",
    "batch_files",
    "landing",
    "invalid",
    "already_clean",
    "for_cleaning",
    "normalized",
    "batch_facts",
    "sliced_cube",
)

FACT_LAYOUT = Layout(
    "quarter_code", partial(quarter_code, "time_id"), sort_by=["time_id"]
)


class Warehouse:
    """A star schema with its cube, staging tables for the latest load, and audit logs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

        self.products = self.table("products", schemas.PRODUCTS)
        self.locations = self.table("locations", schemas.LOCATIONS)
        self.periods = self.table("periods", schemas.PERIODS)
        self.facts = self.table("facts", schemas.FACTS, FACT_LAYOUT)
        self.cube = self.totals(
            "cube", schemas.CUBE, {"total_sales_sum": "sum(total_sales_sum)"}
        )
        self.ids_in_facts = self.totals(
            "ids_in_facts",
            {"city_no": "bigint", "street_no": "bigint"},
            {"city_no": "max(city_no)", "street_no": "max(street_no)"},
        )

        self.batch_files = self.table("batch_files", schemas.LOADED_FILES)
        self.landing = self.table("landing", schemas.LANDING)
        self.invalid = self.table("invalid", schemas.QUARANTINE)
        self.already_clean = self.table("already_clean", schemas.SEQUENCED_ORDERS)
        self.for_cleaning = self.table("for_cleaning", schemas.SEQUENCED_RAW_ORDERS)
        self.cleaned = self.table("cleaned", schemas.CLEANED)
        self.normalized = self.table("normalized", schemas.NORMALIZED)
        self.batch_facts = self.table("batch_facts", schemas.FACTS)
        self.sliced_cube = self.table("sliced_cube", schemas.CUBE)
        self.quarantine = self.table("quarantine", schemas.QUARANTINE)

        self.loaded_files = self.table("loaded_files", schemas.LOADED_FILES)
        self.load_log = self.table("load_log", schemas.LOAD_LOG)
        self.edit_log = self.table("edit_log", schemas.EDIT_LOG)
        self.rejected_edits = self.table("rejected_edits", schemas.REJECTED_EDITS)

    def table(
        self, name: str, schema: schemas.Schema, layout: Layout | None = None
    ) -> Table:
        """Return a table under the warehouse directory."""
        return Table(self.spark, f"{self.folder}/{name}", schema, layout)

    def totals(
        self, name: str, schema: schemas.Schema, merge: Mapping[str, str]
    ) -> AggregateTable:
        """Return an aggregate table under the warehouse directory."""
        return AggregateTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def tables(self) -> dict[str, Table]:
        """Return the standard tables, keyed by name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def create(self) -> None:
        """Create any missing tables."""
        together(self.spark, *(table.create for table in self.tables().values()))

    def clear_batch(self) -> None:
        """Truncate the staging tables of the previous load."""
        self._clear(BATCH_TABLES)

    def reset(self) -> None:
        """Truncate the star schema, the tables referencing its keys, and the file load history."""
        dependent_tables = (
            "loaded_files",
            "sliced_cube",
            "cube",
            "ids_in_facts",
            "batch_facts",
        )
        self._clear((*dependent_tables, *reversed(STAR_TABLES)))

    def restore(self, **table_dfs: DataFrame) -> None:
        """Overwrite the named tables with existing data, e.g. when migrating a warehouse."""
        tables = self.tables()
        together(
            self.spark,
            *(partial(tables[name].replace, df) for name, df in table_dfs.items()),
        )

    def superseded(self) -> list[str]:
        """List the directories, across all tables, that a retention job may delete."""
        table_dirs = filesystem.glob(self.spark, f"{filesystem.escape(self.folder)}/*")
        return [
            path
            for root in table_dirs
            for path in Table(self.spark, root, {}).superseded()
        ]

    def free(self) -> list[str]:
        """Delete data that this run wrote and has since truncated or overwritten.

        DataFrames that still reference that data become invalid. Data from other runs is never
        deleted; its superseded directories are returned for a retention job to clean up.
        """
        for table in self.tables().values():
            table.free()
        return self.superseded()

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def _clear(self, names: Iterable[str]) -> None:
        tables = self.tables()
        for name in names:
            tables[name].clear()
