"""Size and query plan checks for choosing between small-input and large-input strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.scaling.scratch import materialize

# Conservative size estimate for the narrow rows used in window calculations.
ROW_BYTES = 100


def is_small(df: DataFrame) -> bool:
    """Whether the rows fit under ``spark.sql.autoBroadcastJoinThreshold``. Starts no job.

    They do if all the data that their plan reads does, or if the optimizer's estimate does.
    Neither says anything about a plan that explodes rows, so that is never small. A join counts
    as a lookup; materialize one that is many-to-many.
    """
    if has_generator(df):
        return False
    threshold = _get_broadcast_threshold(df)
    execution = df._jdf.queryExecution()
    leaves = execution.analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        input_bytes <= threshold
        or int(execution.optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def has_generator(df: DataFrame) -> bool:
    """Return whether the plan has a generator such as ``explode``, which size estimates ignore."""
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return df._jdf.queryExecution().analyzed().containsPattern(patterns.GENERATE())


def groups_are_small(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group fits the broadcast threshold. Runs a count if ``df`` is large."""
    if is_small(df):
        return True
    return (
        df.groupBy(*keys)
        .count()
        .filter(f"count * {ROW_BYTES} > {_get_broadcast_threshold(df)}")
        .isEmpty()
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a table scan, which is cheap and has a deterministic row order.

    The plan may include filters, explodes and broadcast joins, but no shuffles.
    """
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        node_name, children = node.nodeName(), node.children()
        if node_name == "Join" and _has_broadcast_hint(node.right()):
            stack.append(node.left())
        elif node_name in ("Project", "Filter", "Generate", "Union", "SubqueryAlias"):
            stack.extend(children.apply(index) for index in range(children.size()))
        elif node_name not in (
            "LogicalRelation",
            "LocalRelation",
            "OneRowRelation",
            "Range",
        ):
            return False
    return True


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its input is large; small input is cheaper to recompute.

    Use for results that are read twice, and for aggregates that may turn out small enough to
    broadcast.
    """
    return df if is_small(df) else materialize(df)


def rereadable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for repeated reads, unless it is already a plain scan."""
    return df if is_plain_scan(df) else materialize(df, packed=True)


def spread(df: DataFrame) -> DataFrame:
    """Repartition small input across all cores before heavy work. Large input is already split."""
    if not is_small(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _has_broadcast_hint(node) -> bool:
    return node.nodeName() == "ResolvedHint" and "broadcast" in node.hints().toString()


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
