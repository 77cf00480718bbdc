"""Estimates from mergeable sketches, which shuffle fixed-size summaries instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import row_count
from starloom.functions.text import match_key
from starloom.operators.hierarchy import Hierarchy
from starloom.operators.locations import STATE
from starloom.scaling import lookup, materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# Amounts below this stay exact to the cent when the sketch converts them to double.
MAX_EXACT_DOUBLE = 10**13

# Lower bound on the coalesce target, in case the cluster is still scaling up at planning time.
MIN_SUMMARIES = 1000


def estimate_distinct_addresses(facts: DataFrame, time: Hierarchy) -> DataFrame:
    """Estimate distinct addresses per product and overall for each period above day level.

    HyperLogLog sketches are built once per month and product, then merged for longer periods.
    """
    paths = time.lineage().selectExpr(
        "time_id", "filter(lineage, n -> n.level > 0).id AS periods"
    )
    monthly_sketches = (
        lookup(facts, paths, ["time_id"])
        .withColumn("product_id", F.expr("explode(array(product_id, NULL))"))
        .groupBy("periods", "product_id")
        .agg(
            row_count("facts"),
            F.hll_sketch_agg("location_id", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("time_id", F.explode("periods"))
        .groupBy("time_id", "product_id")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
        )
    )


def estimate_line_value_quantiles(facts: DataFrame, locations: Hierarchy) -> DataFrame:
    """Estimate the median and upper quantiles of line values, per state and overall (null state).

    Each estimate is an actual value from its group.
    """
    values = locations.lift(
        facts.filter("total_sales IS NOT NULL"), state_id=STATE
    ).selectExpr("explode(array(state_id, NULL)) AS state_id", "total_sales")
    quantiles = F.percentile_approx(
        F.expr("double(total_sales)"), list(QUANTILES.values()), QUANTILE_ACCURACY
    ).alias("at")
    estimates = materialize(
        values.groupBy("state_id").agg(row_count("fact_rows"), quantiles)
    )
    amount_type = facts.schema["total_sales"].dataType.simpleString()
    if estimates.filter(
        f"exists(at, value -> abs(value) >= {MAX_EXACT_DOUBLE})"
    ).isEmpty():
        casts = (
            f"cast(at[{i}] AS {amount_type}) AS {name}"
            for i, name in enumerate(QUANTILES)
        )
        return estimates.selectExpr("state_id", "fact_rows", *casts)
    original_values = (
        F.expr(
            f"min(total_sales) FILTER (WHERE double(total_sales) = at[{i}]) AS {name}"
        )
        for i, name in enumerate(QUANTILES)
    )
    joined = lookup(values, estimates, ["state_id"], nulls_match=True)
    return joined.groupBy("state_id", "fact_rows").agg(*original_values)


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find each field's trimmed, lowercased values with relative frequency at least ``support``.

    The first pass finds a bounded candidate set with no false negatives. The second counts only
    those candidates, so the result is exact without shuffling rare values.
    """
    normalized = df.select(*(match_key(field).alias(field) for field in fields))
    # Coalesce so the merge task receives one summary per core rather than per input split. The
    # merged summary holds at most 2 / support values per field, which bounds the broadcast size.
    candidates = (
        normalized.coalesce(
            max(df.sparkSession.sparkContext.defaultParallelism, MIN_SUMMARIES)
        )
        .freqItems(list(fields), support / 2)
        .toDF(*fields)
        .unpivot([], list(fields), "field_name", "field_values")
        .select("field_name", F.explode("field_values").alias("field_value"))
    )
    return (
        normalized.unpivot([], list(fields), "field_name", "field_value")
        .join(F.broadcast(candidates), ["field_name", "field_value"], "semi")
        .groupBy("field_name", "field_value")
        .agg(row_count("estimated_rows"))
        .filter(
            F.col("estimated_rows") >= df.selectExpr(f"count(*) * {support:f}").scalar()
        )
    )
