"""Window calculations that never send a whole table or a large group to a single task.

Rows are range-partitioned into sorted *runs* of similar size. Each run is processed independently,
and one summary row per run propagates counts and values across run boundaries. The sort columns
must define a total order. Range bounds are sampled, so runs are materialized before they are used.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from starloom.scaling.scratch import materialize
from starloom.scaling.sizing import groups_are_small, shuffle_partitions

# monotonically_increasing_id() puts the row index in the lower 33 bits and the partition ID above.
_ROW_BITS = 33
# Sampled bounds produce uneven runs, so assign several to each partition to balance the load.
_RUNS_PER_PARTITION = 8
# The bounds enter the plan as one JSON literal, which by default truncates timestamps to milliseconds.
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a consecutive global row number, starting at 1."""
    runs = _build_sorted_runs(df, order_by)
    is_single_run = len(runs.inputFiles()) <= 1
    offset = (
        "0L"
        if is_single_run
        else _compute_run_offsets(runs, {output_col: F.lit(1)})[output_col]
    )
    row_number = f"{offset} + _row - shiftleft(_run, {_ROW_BITS}) + 1"
    return runs.selectExpr(*df.columns, f"{row_number} AS {output_col}")


def running_totals(
    df: DataFrame, order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a cumulative sum of each integer measure, up to and including the current row."""
    window = (
        Window.partitionBy("_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: F.sum(measure).over(window) for name, measure in measures.items()}
    runs = materialize(
        df.withColumn("_run", _run_number(df, order_by)).withColumns(sums)
    )
    offsets = _compute_run_offsets(runs, measures)
    return runs.selectExpr(
        *df.columns, *(f"{offsets[n]} + {n} AS {n}" for n in measures)
    )


def walk_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    position: str | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add row number, lag and lead columns within each ordered group.

    ``position`` names the output column for the 1-based row number. ``previous`` and ``following``
    map output names to source columns: ``previous`` takes the last non-null value in the preceding
    rows, and ``following`` takes the value in the next row.

    Uses a plain window if every group is known to be small.
    """
    previous, following = previous or {}, following or {}
    if groups_are_small(df, keys):
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            _lag_lead_columns(group_window, position, previous, following)
        )

    runs = _build_sorted_runs(df, [*keys, *order_by]).withColumn(
        "_group", F.struct(*keys)
    )
    run_window = Window.partitionBy("_run", *keys).orderBy("_row")
    local_cols = _lag_lead_columns(run_window, position, previous, following)
    merged_exprs = {name: f"coalesce({name}, _seam_{name})" for name in previous}
    merged_exprs |= {
        name: f"if(_next_row IS NULL, _seam_{name}, {name})" for name in following
    }
    if position:
        merged_exprs[position] = f"{position} + coalesce(_seam_rows, 0)"
    return (
        runs.withColumns(local_cols | {"_next_row": F.lead("_row").over(run_window)})
        .join(
            F.broadcast(_get_run_boundary_values(runs, keys, previous, following)),
            ["_run", "_group"],
            "left",
        )
        .selectExpr(
            *df.columns, *(f"{merged_exprs[name]} AS {name}" for name in local_cols)
        )
    )


def _build_sorted_runs(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered = df.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id())
    return materialize(numbered).withColumn("_run", F.shiftright("_row", _ROW_BITS))


def _run_number(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return the number of sampled range bounds below each row's sort key, using binary search.

    Unlike a range partition ID, this is known before the shuffle, so a window needs no second one.
    """
    key = F.struct(*order_by)
    num_bounds = _RUNS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sample = df.select(key.alias("key")).orderBy(F.xxhash64("key")).limit(num_bounds)
    bounds_df = sample.agg(F.collect_list("key").alias("keys"))
    (bounds_json,) = bounds_df.select(
        F.to_json("keys", _FULL_PRECISION_TIMESTAMP_OPTIONS)
    ).first()
    bounds = F.sort_array(
        F.from_json(
            F.lit(bounds_json),
            bounds_df.schema[0].dataType,
            _FULL_PRECISION_TIMESTAMP_OPTIONS,
        )
    )

    def binary_search_step(run: Column, step: Column) -> Column:
        return F.when(F.get(bounds, run + step - 1) < key, run + step).otherwise(run)

    steps = [1 << power for power in reversed(range(num_bounds.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), binary_search_step)


def _compute_run_offsets(
    runs: DataFrame, measures: Mapping[str, Column]
) -> dict[str, str]:
    """Map each measure to a SQL expression for its total over all preceding runs."""
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    totals_by_run = {
        row["_run"]: row for row in runs.groupBy("_run").agg(*sums).collect()
    }
    preceding_totals = [
        totals_by_run.get(run) for run in range(max(totals_by_run, default=0))
    ]

    def build_offset_expr(name: str) -> str:
        offsets = accumulate(
            (row[name] if row else 0 for row in preceding_totals), initial=0
        )
        return f"array({', '.join(f'{offset}L' for offset in offsets)})[_run]"

    return {name: build_offset_expr(name) for name in measures}


def _lag_lead_columns(
    window: WindowSpec,
    position: str | None,
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {position: F.row_number().over(window).cast("bigint")} if position else {}
    columns |= {
        name: F.last(source, True).over(preceding) for name, source in previous.items()
    }
    return columns | {
        name: F.lead(source).over(window) for name, source in following.items()
    }


def _get_run_boundary_values(
    runs: DataFrame,
    keys: Sequence[str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Return the row offsets and lag/lead values for groups that span multiple runs.

    Only a run's first and last group can cross a boundary, so there are at most two rows per run.
    """
    summaries = runs.groupBy("_run", *keys).agg(
        F.expr("count(*) AS _rows"),
        *(
            F.expr(
                f"max_by({source}, if({source} IS NULL, NULL, _row)) AS _edge_{name}"
            )
            for name, source in previous.items()
        ),
        *(
            F.expr(f"min_by({source}, _row) AS _edge_{name}")
            for name, source in following.items()
        ),
    )
    window = Window.partitionBy(*keys).orderBy("_run")
    boundary_cols = _lag_lead_columns(
        window,
        None,
        {f"_seam_{name}": f"_edge_{name}" for name in previous},
        {f"_seam_{name}": f"_edge_{name}" for name in following}
        | {"_next_run": "_run"},
    )
    boundary_cols["_seam_rows"] = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.withColumns(boundary_cols)
        .filter("_seam_rows IS NOT NULL OR _next_run IS NOT NULL")
        .select("_run", F.struct(*keys).alias("_group"), *boundary_cols)
    )
