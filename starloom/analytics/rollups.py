"""Sales rollups for the upper hierarchy levels, which the leaf-level cube does not cover.

Facts are pre-aggregated to leaf level, or to month and city, before being exploded to one row per
ancestor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import key_number
from starloom.functions.measures import money_sum, row_count, sales_sum, units
from starloom.operators.hierarchy import Hierarchy
from starloom.operators.keyed import repeated_keys
from starloom.operators.locations import CITY, STATE, ZIP
from starloom.operators.periods import HALF, MONTH, QUARTER, YEAR
from starloom.scaling import lookup, materialize, settle
from starloom.schemas import FACTS, LOCATIONS

FLAT_SALES_SCHEMA = FACTS | dict.fromkeys(
    ("product_name", "address", "city_name", "zip_id", "state_id")
    + ("month_id", "quarter_id", "half_id", "year_id"),
    "string",
)


def build_time_rollup(facts: DataFrame, time: Hierarchy) -> DataFrame:
    """Roll facts up to every time member, with an exact distinct product count."""
    daily_totals = facts.groupBy("time_id", "product_id").agg(*_fact_aggregates())
    totals = (
        lookup(
            daily_totals, time.closure().select("time_id", "ancestor_id"), ["time_id"]
        )
        .groupBy(F.col("ancestor_id").alias("time_id"), "product_id")
        .agg(*_rollup_aggregates())
        .groupBy("time_id")
        .agg(*_rollup_aggregates(), row_count("products"))
    )
    count_cols = ["fact_rows", "units", "products"]
    return (
        time.members.join(totals, "time_id", "left")
        .fillna(0, count_cols)
        .select("time_id", "time_desc", "time_level", *count_cols, "total_sales_sum")
    )


def build_location_rollup(facts: DataFrame, locations: Hierarchy) -> DataFrame:
    """Roll facts up to every location member, with its share of its parent's sales."""
    direct_totals = facts.groupBy("location_id").agg(*_fact_aggregates())
    is_parent = F.expr(
        "bool_or(reached != location_id OR reached = parent_id) AS is_parent"
    )
    totals = materialize(
        locations.lineage()
        .join(direct_totals, "location_id")
        .withColumn("reached", F.explode("lineage.id"))
        .groupBy("reached")
        .agg(*_rollup_aggregates(), is_parent)
        .withColumnRenamed("reached", "location_id")
    )
    parent_totals = totals.filter("is_parent").selectExpr(
        "location_id AS parent_id", "total_sales_sum AS parent_sum"
    )
    members = lookup(locations.members, settle(parent_totals), ["parent_id"], "left")
    return members.join(totals, "location_id", "left").selectExpr(
        *LOCATIONS,
        "coalesce(fact_rows, 0) AS fact_rows",
        "total_sales_sum",
        "try_divide(double(total_sales_sum), double(parent_sum)) AS share_of_parent",
    )


def build_multi_grain_cube(
    facts: DataFrame, time: Hierarchy, locations: Hierarchy
) -> DataFrame:
    """Build a cube over product, month and state, with exact distinct order counts.

    Most order ids have a single fact row, so their counts are additive. Only ids shared by several
    rows go through the distinct count, which expands each of them to all eight grouping sets.
    """
    dimensions = ("product_id", "month_id", "state_id")
    enriched_facts = time.lift(locations.lift(facts, state_id=STATE), month_id=MONTH)
    shared_ids = settle(repeated_keys(facts, ["order_id"]))
    order_count = F.expr("sum(lone_ids) + count(DISTINCT shared_id) AS order_count")
    return (
        lookup(enriched_facts, shared_ids, ["order_id"], "left", keys_from=facts)
        .groupBy(
            *dimensions, F.expr("if(occurrences IS NULL, NULL, order_id) AS shared_id")
        )
        .agg(
            *_fact_aggregates(),
            F.expr("count(order_id) FILTER (WHERE occurrences IS NULL) AS lone_ids"),
        )
        .cube(*dimensions)
        .agg(*_rollup_aggregates(), order_count)
        .select(*dimensions, "fact_rows", "units", "order_count", "total_sales_sum")
    )


def node_pair_totals(
    facts: DataFrame, time: Hierarchy, locations: Hierarchy
) -> DataFrame:
    """Aggregate facts for every pair of non-leaf time and location nodes."""
    for dim in (locations, time):
        path_sql = "transform(filter(lineage, node -> node.level > 0), node -> (node.id, node.level))"
        paths = dim.lineage().selectExpr(dim.id, f"{path_sql} AS {dim.id}_path")
        facts = lookup(facts, paths, [dim.id])
    totals = facts.groupBy("time_id_path", "location_id_path").agg(*_fact_aggregates())
    for dim in (locations, time):
        totals = totals.selectExpr(
            "*", f"inline({dim.id}_path) AS ({dim.id}, {dim.level})"
        )
    pairs = totals.groupBy("time_id", "location_id", "time_level", "location_level")
    return pairs.agg(*_rollup_aggregates())


def flat_sales(
    facts: DataFrame, products: DataFrame, time: Hierarchy, locations: Hierarchy
) -> DataFrame:
    """Return one denormalized row per fact, with nulls for unresolved names or ancestors."""
    latest_name = F.max_by("product_name", key_number("product_key")).alias(
        "product_name"
    )
    names = settle(products.groupBy("product_id").agg(latest_name))
    addresses = locations.flatten(
        {"zip_id": ZIP, "state_id": STATE}, {"city_name": CITY}
    ).selectExpr(
        "location_id", "location_name AS address", "city_name", "zip_id", "state_id"
    )
    time_levels = {
        "month_id": MONTH,
        "quarter_id": QUARTER,
        "half_id": HALF,
        "year_id": YEAR,
    }
    days = time.flatten(time_levels).select("time_id", *time_levels)
    denormalized = facts
    for key, dim in {
        "product_id": names,
        "location_id": addresses,
        "time_id": days,
    }.items():
        denormalized = lookup(denormalized, dim, [key], "left", keys_from=facts)
    return denormalized.select(*FLAT_SALES_SCHEMA)


def _fact_aggregates() -> list[Column]:
    return [row_count("fact_rows"), units(), sales_sum()]


def _rollup_aggregates() -> list[Column]:
    return [
        F.expr("sum(fact_rows) AS fact_rows"),
        F.expr("sum(units) AS units"),
        money_sum("total_sales_sum").alias("total_sales_sum"),
    ]
