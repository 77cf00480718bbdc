"""Load orders into a warehouse from CSV files, landing rows or the cleaned stage.

    files -> landing -> cleaned -> normalized -> dimensions -> facts -> cube
                |          |            |
                +----------+------------+--> quarantine

There are no cross-table transactions. Instead, the write order (dimensions, facts, cube, loaded
files) preserves referential integrity, and every step is idempotent. To recover from an
interruption, rerun the same load. If the cleaned stage was already written, you can call
``load_cleaned`` instead, which also skips any later steps that completed.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.analytics.matching import repair_addresses, with_repaired_addresses
from starloom.jobs import store
from starloom.operators.cleansing import (
    get_cleaned_lines,
    validate_and_deduplicate,
    get_rejected_lines,
    with_source_metadata,
)
from starloom.operators.facts import build_fact
from starloom.operators.files import account_for_records, sequence_files, unseen_files
from starloom.operators.normalize import normalize_orders
from starloom.operators.validation import (
    flag_strict_load_errors,
    route_rows,
    trim_text,
    replace_with_typed_columns,
)
from starloom.scaling import materialize, scratch_scope, spread, together
from starloom.schemas import LANDING, ORDER_FIELDS
from starloom.sources.csv_files import are_read_whole, read_order_files, reading_tasks
from starloom.sources.inbox import find_files
from starloom.sources.table import TableWrite
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadRefused(ValueError):
    """Raised when a strict load finds an invalid record. The permanent tables are unchanged."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a batch.

    Attributes:
        name: Tag for the batch's facts and rejected rows. Reuse a name only to rerun the same
            batch. A named load preserves rows quarantined by earlier loads.
        strict: Reject the whole batch if any record is invalid.
        every_price_change: Also create a product version when a price reverts to an earlier value.
        repair_addresses: Replace a malformed address with a known street if exactly one matches.
    """

    name: str = ""
    strict: bool = False
    every_price_change: bool = False
    repair_addresses: bool = False


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    """Summary of a completed load.

    Attributes:
        files: The loaded files, including empty ones, with record counts by outcome.
        facts: The appended facts.
        cube_has_rows: Whether the cube is non-empty after the load.
        skipped: Paths in the input directories that were not read, mapped to the reason.
    """

    files: DataFrame
    facts: DataFrame
    cube_has_rows: bool
    skipped: Mapping[str, str] = field(default_factory=dict)


def load_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    folder: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Load CSV files, or directories of CSV files, as one batch into the warehouse at ``folder``.

    Paths are literal, not globs, and records are sequenced in the order the paths are given. If a
    path does not exist, ``FileNotFoundError`` is raised with that path and nothing is written.
    """
    with scratch_scope(spark) as scratch_dir:
        listing = find_files(spark, paths, f"{scratch_dir}/copies")
        for path, reason in listing.skipped.items():
            log.warning("not loaded (%s): %s", reason, path)
        report = load_listed_files(
            Warehouse(spark, folder), listing.files, listing.paths, options
        )
    return replace(report, skipped=listing.skipped)


def load_listed_files(
    warehouse: Warehouse,
    files: DataFrame,
    paths: Sequence[str],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Load the ``files`` listed under ``paths``, skipping any already loaded (by name and size)."""
    with scratch_scope(warehouse.spark):
        history = warehouse.loaded_files.read()
        max_id = (
            0
            if warehouse.loaded_files.is_blank()
            else history.agg(F.max("file_id")).first()[0]
        )
        new_files = sequence_files(unseen_files(files, history), max_id or 0)
        if new_files.isEmpty():
            log.info("no new files")
            empty_facts = warehouse.facts.read_writes([])
            return LoadReport(
                build_file_report(warehouse).limit(0),
                empty_facts,
                warehouse.cube.has_rows(),
            )
        begin_load(warehouse, options)
        batch_files, landing = together(
            warehouse.spark,
            lambda: warehouse.batch_files.replace(new_files),
            lambda: land_files(warehouse, new_files, paths, options),
        )
    new_facts = _load_records(warehouse, landing, options)
    report = LoadReport(
        build_file_report(warehouse), new_facts, warehouse.cube.has_rows()
    )
    log.info(
        "%d new files loaded; cube has rows: %s",
        batch_files.count(),
        report.cube_has_rows,
    )
    return report


def load_landing(
    warehouse: Warehouse, landing: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Load raw order rows, sequenced by a unique ``src_seq``, and return the appended facts."""
    begin_load(warehouse, options)
    return _load_records(
        warehouse, landing.withColumn("is_malformed", F.lit(False)), options
    )


def load_cleaned(
    warehouse: Warehouse, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Complete a load from the cleaned stage and return the facts appended by this batch."""
    store_dimensions(warehouse, options)
    new_facts = store_facts(warehouse)
    if not warehouse.batch_files.is_blank():
        warehouse.loaded_files.append(
            warehouse.batch_files.read(), _get_batch_tag(warehouse)
        )
    return new_facts


def begin_load(warehouse: Warehouse, options: LoadOptions = DEFAULT_OPTIONS) -> None:
    """Create missing tables and clear the previous batch. Must run before the steps below."""
    warehouse.create()
    warehouse.clear_batch()
    if not options.name:
        warehouse.quarantine.clear()


def land_files(
    warehouse: Warehouse,
    files: DataFrame,
    paths: Sequence[str],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Read sequenced files into the landing table and quarantine their malformed records."""
    # Repeatedly loaded directories contain mostly old files, so prune by modification time.
    min_mtime, tasks, unsplit = files.agg(
        F.min("modified"), reading_tasks(), are_read_whole()
    ).first()
    records = read_order_files(
        warehouse.spark,
        paths,
        modified_from=min_mtime,
        tasks=tasks,
        all_whole=unsplit,
        listing=files,
    )
    sequenced = records.withColumn("src_seq", F.expr("seq_offset + record_no"))
    landing = warehouse.landing.replace(sequenced)
    malformed = landing.filter("is_malformed").withColumn("reason", F.lit("malformed"))
    store.quarantine(
        warehouse, malformed, store.quarantine_tag("malformed", options.name)
    )
    return landing


def stage_routed_rows(warehouse: Warehouse, landing: DataFrame) -> list[DataFrame]:
    """Write invalid, clean and dirty rows to separate tables for inspection before cleansing."""
    with scratch_scope(warehouse.spark):
        routed = materialize(route_rows(landing))
        return together(
            warehouse.spark,
            lambda: store.replace_invalid(
                warehouse, routed.filter("route = 'invalid'")
            ),
            lambda: warehouse.already_clean.replace(
                replace_with_typed_columns(routed.filter("route = 'cleaned'"))
            ),
            lambda: warehouse.for_cleaning.replace(
                routed.filter("route = 'for_cleaning'")
            ),
        )


def stage_landing(
    warehouse: Warehouse, landing: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Cleanse landing rows, write them to the cleaned stage and return the result.

    The input is saved to the ``landing`` table unless the batch already has one. Rejected rows,
    with their source metadata, overwrite the ``invalid`` table and are added to the quarantine.
    """

    def store_landing() -> None:
        if warehouse.landing.is_blank():
            warehouse.landing.replace(
                store.add_missing_columns(landing, LANDING, is_malformed="false")
            )

    def store_rejects() -> None:
        invalid = store.replace_invalid(
            warehouse, with_source_metadata(get_rejected_lines(lines), landing)
        )
        store.quarantine(
            warehouse, invalid, store.quarantine_tag("rejected", options.name)
        )

    with scratch_scope(warehouse.spark):
        lines, _ = together(
            warehouse.spark, lambda: validate_and_deduplicate(landing), store_landing
        )
        # Write rejected rows first, because committing the cleaned stage marks this step complete.
        cleaned, _ = together(
            warehouse.spark, lambda: get_cleaned_lines(lines), store_rejects
        )
        if options.repair_addresses:
            valid = replace_with_typed_columns(lines.filter("reason IS NULL"))
            repairs = repair_addresses(valid, warehouse.locations.read())
            cleaned = with_repaired_addresses(cleaned, repairs)
        warehouse.for_cleaning.clear()
        return warehouse.cleaned.replace(cleaned, options.name)


def stage_orders(
    warehouse: Warehouse, orders: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Begin a load by staging already typed orders, preserving their ids."""
    begin_load(warehouse, options)
    lineage_exprs = (
        "NULL AS src_seq",
        "order_id AS source_order_id",
        "false AS rekeyed",
    )
    cleaned = trim_text(spread(orders)).selectExpr(*ORDER_FIELDS, *lineage_exprs)
    return warehouse.cleaned.replace(cleaned, options.name)


def store_dimensions(
    warehouse: Warehouse, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Normalize the cleaned stage and merge it into the product, location and time dimensions."""
    tag = _get_batch_tag(warehouse)
    cleaned = warehouse.cleaned.read()
    normalized = normalize_orders(cleaned)

    def store_locations() -> None:
        if not warehouse.normalized.has_tag(tag):
            warehouse.normalized.replace(normalized, tag)
        if not warehouse.locations.has_tag(tag):
            store.merge_locations(warehouse, warehouse.normalized.read(), tag)

    # These merges don't use the parsed columns, so they need not wait for the normalized write.
    merges = {
        warehouse.products: partial(
            store.merge_products, every_change=options.every_price_change
        ),
        warehouse.periods: store.merge_periods,
    }
    steps = [
        partial(merge, warehouse, normalized, tag)
        for table, merge in merges.items()
        if not table.has_tag(tag)
    ]
    load_name = get_staged_load_name(warehouse)
    steps.append(partial(store.quarantine_unplaceable, warehouse, cleaned, load_name))
    with scratch_scope(warehouse.spark):
        together(warehouse.spark, store_locations, *steps)
    log.info("dimensions stored")


def store_facts(warehouse: Warehouse) -> DataFrame:
    """Append the batch's new facts, refresh the cube and return the appended facts."""
    tag = _get_batch_tag(warehouse)
    if not warehouse.batch_facts.has_tag(tag):
        with scratch_scope(warehouse.spark):
            inputs = (warehouse.normalized, warehouse.products, warehouse.locations)
            warehouse.batch_facts.replace(
                build_fact(*(table.read() for table in inputs)), tag
            )
    new_facts = store.append_new_facts(warehouse, warehouse.batch_facts.read(), tag)
    store.refresh_cube(warehouse)
    log.info("facts and cube stored")
    return new_facts


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return total and per-outcome record counts for each file in the latest load."""
    stages = (
        warehouse.batch_files,
        warehouse.landing,
        warehouse.invalid,
        warehouse.cleaned,
    )
    return account_for_records(*(table.read() for table in stages))


def read_facts_with_load_name(warehouse: Warehouse) -> DataFrame:
    """Read the fact table with a ``load`` column naming the load that appended each row."""
    tagged = warehouse.facts.read_tagged("load")
    return tagged.withColumn("load", F.regexp_extract("load", r"\Abatch[0-9]+_(.*)", 1))


def get_staged_load_name(warehouse: Warehouse) -> str:
    """Return the name of the load that wrote the current cleaned stage."""
    return _get_cleaned_stage_write(warehouse).tag


def _get_cleaned_stage_write(warehouse: Warehouse) -> TableWrite:
    writes = warehouse.cleaned.writes()
    if not writes:
        raise ValueError(f"no load has reached the cleaned stage in {warehouse.folder}")
    return writes[-1]


def _get_batch_tag(warehouse: Warehouse) -> str:
    """Return the tag for downstream writes. It changes each time the cleaned stage is written."""
    stage_write = _get_cleaned_stage_write(warehouse)
    return f"batch{stage_write.number}_{stage_write.tag}"


def _load_records(
    warehouse: Warehouse, landing: DataFrame, options: LoadOptions
) -> DataFrame:
    if options.strict:
        first_error = (
            flag_strict_load_errors(landing)
            .filter("fault IS NOT NULL")
            .orderBy("src_seq")
            .first()
        )
        if first_error:
            raise LoadRefused(f"{first_error.fault} record: {first_error.asDict()}")
    stage_landing(warehouse, landing.filter("NOT is_malformed"), options)
    log.info("orders cleansed")
    return load_cleaned(warehouse, options)
