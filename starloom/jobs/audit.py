"""Row count reconciliation across the stages of a load."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.jobs.load import get_staged_load_name
from starloom.jobs.store import quarantine_tag
from starloom.operators.validation import route_rows
from starloom.scaling import scratch_scope
from starloom.sources.warehouse import Warehouse


def audit_load(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Compute row counts for each stage of the latest load, append them to the log and return them.

    The counts are read from the persisted tables, so this invariant validates the load itself:
    ``landing = incomplete + header + bad_cast + surplus_copies + cleaned``.
    """
    load_name = get_staged_load_name(warehouse)
    load_tags = [
        quarantine_tag(kind, load_name) for kind in ("rejected", "unplaceable")
    ]
    quarantined = warehouse.quarantine.read_tagged("tag").filter(
        F.col("tag").isin(load_tags)
    )
    reasons = ("incomplete", "header", "bad_cast", "unplaceable")
    with scratch_scope(warehouse.spark):
        counts = [
            _compute_metrics(
                route_rows(landing),
                landing="count(*)",
                fast_path="count_if(route = 'cleaned')",
                for_cleaning="count_if(route = 'for_cleaning')",
            ),
            _compute_metrics(
                quarantined,
                **{reason: f"count_if(reason = '{reason}')" for reason in reasons},
                duplicate_groups="count_if(reason = 'duplicate')",
                surplus_copies="coalesce(sum(copies - 1), 0)",
            ),
            _compute_metrics(
                warehouse.cleaned.read(),
                cleaned="count(*)",
                rekeyed="count_if(rekeyed)",
            ),
            _compute_metrics(warehouse.products.read(), product_versions="count(*)"),
            _compute_metrics(warehouse.locations.read(), locations="count(*)"),
            _compute_metrics(warehouse.periods.read(), periods="count(*)"),
            _compute_metrics(warehouse.facts.read(), facts="count(*)"),
            _compute_metrics(warehouse.cube.read(), cube_cells="count(*)"),
        ]
        log_entries = reduce(DataFrame.unionByName, counts).withColumn(
            "logged_at", F.now()
        )
        return warehouse.load_log.append(log_entries).drop("logged_at")


def _compute_metrics(rows: DataFrame, **aggregates: str) -> DataFrame:
    totals = rows.selectExpr(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
    return totals.unpivot([], list(aggregates), "measure", "row_count")
