"""Query the stored hierarchies and use them to slice the sales cube."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import cube
from starloom.operators.hierarchy import Hierarchy, get_leaf_members
from starloom.plans.workspace import (
    create_empty_warehouse,
    publish,
    read_location_hierarchy,
    read_star_schema,
    read_time_hierarchy,
)
from starloom.scaling import together
from starloom.sources.dataset import read_table, read_tables
from starloom.sources.table import Layout


def slice_stored_sales(
    spark: SparkSession,
    data_dir: str,
    time_node: str | None = None,
    location_node: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Write a cube slice, optionally filtered by time node, location node and product."""
    facts, periods, locations = read_tables(
        spark, data_dir, "stored_facts", "stored_periods", "stored_locations"
    )
    days, streets = get_leaf_members(periods, time_node, locations, location_node)
    cells = cube.slice_cube(facts, days, streets, product_id)
    return create_empty_warehouse(spark).sliced_cube.replace(cells)


def slice_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full cube with no filters applied."""
    return slice_stored_sales(spark, data_dir)


def slice_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube slice for Q4 2023."""
    return slice_stored_sales(spark, data_dir, time_node="Q20230204")


def slice_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube slice for state KV."""
    return slice_stored_sales(spark, data_dir, location_node="KV")


def dice_time_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube slice for year 2023 and zip code KV 04010."""
    return slice_stored_sales(
        spark, data_dir, time_node="Y2023", location_node="KV04010"
    )


def slice_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube slice for product PID_0001."""
    return slice_stored_sales(spark, data_dir, product_id="PID_0001")


def serve_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all requested slices in one fact table scan and write them partitioned by request."""
    requests = read_table(spark, data_dir, "slice_requests")
    slices = cube.compute_requested_slices(*read_star_schema(spark, data_dir), requests)
    return publish(slices, "slices", Layout("request_id"))


def time_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested members of the time hierarchy."""
    requests = read_table(spark, data_dir, "member_requests").filter(
        "hierarchy_name = 'time'"
    )
    return read_time_hierarchy(spark, data_dir).answer(requests)


def location_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested members of the location hierarchy."""
    requests = read_table(spark, data_dir, "member_requests").filter(
        "hierarchy_name = 'location'"
    )
    return read_location_hierarchy(spark, data_dir).answer(requests)


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a closure table of member-ancestor pairs for both hierarchies, including self-pairs."""
    pairs = _select_from_hierarchies(
        spark, data_dir, lambda hierarchy, _: hierarchy.closure()
    )
    columns = ("member_id", "ancestor_id", "member_level", "ancestor_level", "distance")
    return publish(pairs.select("hierarchy_name", *columns), "hierarchy_closure")


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root members of both hierarchies: all years and all states."""
    return _select_from_hierarchies(
        spark, data_dir, lambda hierarchy, _: hierarchy.select()
    )


def hierarchy_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select year 2023 and state KV, each at its own hierarchy level."""
    return _select_from_hierarchies(
        spark,
        data_dir,
        lambda hierarchy, node: hierarchy.select(node, hierarchy.top_level),
    )


def hierarchy_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all descendants of year 2023 and state KV."""
    return _select_from_hierarchies(
        spark, data_dir, lambda hierarchy, node: hierarchy.select(node)
    )


def hierarchy_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down to the days of year 2023 and the streets of state KV."""
    return _select_from_hierarchies(
        spark, data_dir, lambda hierarchy, node: hierarchy.select(node, grain=0)
    )


def _select_from_hierarchies(
    spark: SparkSession, data_dir: str, selector: Callable[[Hierarchy, str], DataFrame]
) -> DataFrame:
    """Apply ``selector`` to both hierarchies and union the results under common column names."""

    def select_members(name: str, hierarchy: Hierarchy, node: str) -> DataFrame:
        column_mapping = {
            hierarchy.id: "member_id",
            hierarchy.name: "member_name",
            hierarchy.level: "member_level",
        }
        members = selector(hierarchy, node).withColumnsRenamed(column_mapping)
        return members.selectExpr(f"'{name}' AS hierarchy_name", "*")

    periods, locations = together(
        spark,
        lambda: select_members("time", read_time_hierarchy(spark, data_dir), "Y2023"),
        lambda: select_members(
            "location", read_location_hierarchy(spark, data_dir), "KV"
        ),
    )
    return periods.unionByName(locations)
