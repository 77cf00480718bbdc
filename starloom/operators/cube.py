"""Build and slice the sales cube over product, day and street. A null id means "all"."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.functions.measures import row_count, sales_sum
from starloom.operators.hierarchy import Hierarchy
from starloom.scaling import (
    has_hot_key,
    is_small,
    lookup,
    rereadable,
    settle,
    spread,
    together,
)
from starloom.schemas import CUBE_KEY, MONEY_SUM_TYPE

# Target fact rows per task, which bounds the cells a task holds regardless of input size.
FACTS_PER_TASK = 150_000
# Row limit for single-step aggregation. Small files can hold millions of rows, so rows are counted.
SMALL_FACTS_THRESHOLD = 300_000


def cube_cells(facts: DataFrame, fixed: Sequence[str] = ()) -> GroupedData:
    """Group facts by every grouping set that includes all the ``fixed`` dimensions."""
    cube_dims = [name for name in CUBE_KEY if name not in fixed]
    return facts.groupingSets(
        [[*fixed, *subset] for subset in _powerset(cube_dims)], *CUBE_KEY
    )


def sales_cube(facts: DataFrame) -> DataFrame:
    """Aggregate sales by each product, day and street in the facts, including all subtotals.

    Most cells contain a single fact, so map-side aggregation uses a lot of memory without reducing
    the shuffle. Large inputs are instead repartitioned by street for cells that have a street, and
    by product for the remaining cells that have a product.
    """
    facts = facts.select(*CUBE_KEY, "total_sales")
    if is_small(facts) and facts.count() <= SMALL_FACTS_THRESHOLD:
        return cube_cells(spread(facts)).agg(sales_sum())
    facts = rereadable(facts)
    tasks = _estimate_num_tasks(facts)
    subcubes = together(
        facts.sparkSession,
        lambda: _cube_by_key(facts, ["location_id"], ["product_id", "time_id"], tasks),
        lambda: _cube_by_key(facts, ["product_id"], ["time_id"], tasks),
    )
    cells = _union_all(*subcubes, facts.rollup("time_id").agg(sales_sum()))
    return cells.select(*CUBE_KEY, "total_sales_sum")


def sort_totals_first(cube: DataFrame) -> DataFrame:
    """Sort cells by product, day and street, with each subtotal before its detail rows."""
    return cube.orderBy(*(F.asc_nulls_first(name) for name in CUBE_KEY))


def get_affected_cells(cube: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the cells affected by ``new_facts``, with their previous and updated totals."""
    deltas = settle(
        cube_cells(spread(new_facts)).agg(row_count("new_facts"), sales_sum())
    )
    previous = cube.withColumnRenamed("total_sales_sum", "previous_sum")
    if not is_small(previous):
        days = settle(deltas.select("time_id").distinct())
        previous = lookup(previous, days, ["time_id"], "semi", nulls_match=True)
    new_sum = "coalesce(previous_sum + total_sales_sum, previous_sum, total_sales_sum)"
    return lookup(
        deltas, previous, CUBE_KEY, "left", nulls_match=True, skewed=False
    ).selectExpr(
        *CUBE_KEY,
        "new_facts",
        "previous_sum",
        f"cast({new_sum} AS {MONEY_SUM_TYPE}) AS total_sales_sum",
    )


def slice_cube(
    facts: DataFrame,
    days: DataFrame | None = None,
    streets: DataFrame | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Return the cube cells for the given days, streets and product; ``None`` means no filter.

    A filtered dimension has no "all" cells, so the facts are filtered first and only the
    remaining grouping sets are computed.
    """
    fixed = []
    if product_id is not None:
        facts = facts.filter(F.col("product_id") == product_id)
        fixed.append("product_id")
    for dimension, leaves in (("time_id", days), ("location_id", streets)):
        if leaves is not None:
            facts = _filter_by_leaves(
                facts, settle(leaves.select(dimension)), dimension
            )
            fixed.append(dimension)
    return (
        cube_cells(facts, fixed=fixed).agg(sales_sum()) if fixed else sales_cube(facts)
    )


def compute_requested_slices(
    facts: DataFrame, time: Hierarchy, locations: Hierarchy, requests: DataFrame
) -> DataFrame:
    """Compute a slice for each ``time_node``, ``location_node`` and ``product_id`` in ``requests``.

    The facts are counted, then scanned once. Each fact is exploded into the filters it matches
    (bounded by hierarchy depth) and semi-joined to the requests. Equal requests share an aggregate.
    """
    filters = {
        "location_id": "location_node",
        "time_id": "time_node",
        "product_id": "product_node",
    }
    facts = spread(facts.select(*CUBE_KEY, "total_sales"))
    df = facts.withColumn("product_node", F.array("product_id"))
    for hierarchy in (locations, time):
        node_col = filters[hierarchy.id]
        requested = requests.selectExpr(f"{node_col} AS ancestor_id").distinct()
        pairs = lookup(
            hierarchy.closure().filter(f"{hierarchy.level} = 0"),
            requested,
            ["ancestor_id"],
            "semi",
        )
        ancestors = pairs.groupBy(hierarchy.id).agg(
            F.collect_list("ancestor_id").alias(node_col)
        )
        df = lookup(df, settle(ancestors), [hierarchy.id], "left", keys_from=facts)
    for node_col in filters.values():
        df = df.withColumn(
            node_col,
            F.expr(
                f"explode(array_append(coalesce({node_col}, array()), string(NULL)))"
            ),
        )

    requests = requests.withColumnRenamed("product_id", "product_node")
    node_cols = [*filters.values()]
    df = lookup(df, requests.select(*node_cols), node_cols, "semi", nulls_match=True)
    if not is_small(facts):
        # Each row expands to up to eight cells, which its task holds until the shuffle.
        df = df.withColumn("origin", F.spark_partition_id())
        df = df.repartition(_estimate_num_tasks(facts), "origin", *CUBE_KEY).drop(
            "origin"
        )
    for dim, node_col in filters.items():
        df = df.withColumn(
            dim,
            F.expr(
                f"explode(if({node_col} IS NULL, array({dim}, NULL), array({dim})))"
            ),
        )
    cells = df.groupBy(*node_cols, *CUBE_KEY).agg(sales_sum())
    slices = lookup(cells, requests, node_cols, nulls_match=True)
    return slices.select("request_id", *CUBE_KEY, "total_sales_sum")


def _powerset(names: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]


def _estimate_num_tasks(facts: DataFrame) -> int:
    cores = facts.sparkSession.sparkContext.defaultParallelism
    return max(facts.count() // FACTS_PER_TASK, cores)


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _cube_by_key(
    facts: DataFrame, keys: Sequence[str], cube_dims: Sequence[str], tasks: int
) -> DataFrame:
    """Aggregate sales by ``keys`` combined with every subset of ``cube_dims``.

    Hot keys are handled separately to avoid skew. Their totals and cells by the last dimension
    (day) are few, so these are aggregated map-side. Their cells by product are about as numerous
    as their facts, so for those the facts are repartitioned by key and product.
    """
    is_hot = has_hot_key(facts, keys, tasks)
    subsets = _powerset(cube_dims)
    hot_facts, (*other_dims, day_col) = facts.filter(is_hot), cube_dims
    hot_cubes = [
        hot_facts.groupingSets([[*keys], [*keys, day_col]], *keys, day_col).agg(
            sales_sum()
        )
    ]
    if other_dims:
        hot_cubes.append(
            _cube_by_key(
                hot_facts,
                [*keys, *other_dims],
                [day_col],
                _estimate_num_tasks(hot_facts),
            )
        )
    # Exploding preserves the partitioning, whereas grouping sets would trigger another shuffle.
    cells = [
        F.struct(
            F.lit(subset_id).alias("subset"),
            *(
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in cube_dims
            ),
        )
        for subset_id, subset in enumerate(subsets)
    ]
    partitioned = (
        facts.filter(~is_hot)
        .select(*keys, *cube_dims, "total_sales")
        .repartition(tasks, *keys)
    )
    exploded = partitioned.select(*keys, "total_sales", F.inline(F.array(cells)))
    return _union_all(
        exploded.groupBy(*keys, "subset", *cube_dims).agg(sales_sum()).drop("subset"),
        *hot_cubes,
    )


def _filter_by_leaves(facts: DataFrame, leaves: DataFrame, dimension: str) -> DataFrame:
    """Filter facts to the given leaves. An id range predicate lets large scans skip row groups."""
    if not is_small(facts):
        min_id, max_id = leaves.agg(F.min(dimension), F.max(dimension)).first()
        facts = facts.filter(F.col(dimension).between(min_id, max_id))
    return lookup(facts, leaves, [dimension], "semi")
