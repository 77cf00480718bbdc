"""Tests for the shuffle, read and write volumes of large-scale query plans."""

import re
import threading
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starloom import Warehouse, load_landing, scaling, schemas, slice_warehouse
from starloom.jobs import load, store
from starloom.operators import cube
from starloom.operators.cleansing import cleanse_orders, validate_and_deduplicate
from starloom.operators.locations import location_dimension, get_new_locations
from starloom.operators.normalize import normalize_orders
from starloom.plans import slices
from starloom.plans.workspace import clone_warehouse, read_star_schema
from starloom.scaling import joins
from starloom.sources.dataset import read_table
from starloom.sources.warehouse import STAR_TABLES
from tests.helpers import (
    frame,
    landing,
    collect_metric,
    physical_plan,
    collect_rows,
    watching_writes,
)


def make_synthetic_facts(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id AS order_id",
        "'PID_' || id % 1000 AS product_id",
        "'S' || id % 977 AS location_id",
        "'D2023010101' || (10 + id % 19) AS time_id",
        "1 AS quantity_ordered",
        "cast(nullif(id % 5, 0) AS decimal(21,2)) AS total_sales",
    )


def append_batch(warehouse: Warehouse, history, batch):
    warehouse.facts.replace(history)
    yield warehouse.facts
    store.append_new_facts(warehouse, batch)


@pytest.mark.parametrize("job", [append_batch])
def test_append_shuffle_volume_does_not_scale_with_history_size(
    spark, large, tmp_path, job
):
    shuffle_totals = {}
    for history_size in (5_000, 50_000):
        warehouse = Warehouse(spark, str(tmp_path / str(history_size)))
        steps = job(
            warehouse,
            make_synthetic_facts(spark, 0, history_size),
            make_synthetic_facts(spark, -1500, 500),
        )
        table = next(steps)
        with watching_writes(
            lambda df: collect_metric(df, "shuffleRecordsWritten")
        ) as shuffle_counts:
            next(steps, None)
        shuffle_totals[history_size] = sum(shuffle_counts)
        assert table.read().count() == history_size + 1500
    assert 2000 < shuffle_totals[50_000] < 1.05 * shuffle_totals[5_000]


def test_load_runs_skew_detection_only_on_shuffle_free_plans(spark, large, awkward_dir):
    warehouse = clone_warehouse(spark, awkward_dir, *STAR_TABLES)
    with patch.object(joins, "_salts_per_key", wraps=joins._salts_per_key) as spy:
        load_landing(warehouse, read_table(spark, awkward_dir, "landing_rows"))
    plans = (physical_plan(call.args[0]) for call in spy.call_args_list)
    stream_side_plans = [plan.split("BroadcastExchange")[0] for plan in plans]
    assert stream_side_plans and not [
        plan for plan in stream_side_plans if "Exchange" in plan
    ]


def test_valid_rows_are_not_shuffled_by_source_sequence(spark, large, awkward_dir):
    with watching_writes(physical_plan) as plans:
        scaling.materialize(
            cleanse_orders(read_table(spark, awkward_dir, "landing_rows"))
        )
    assert not re.search(r"hashpartitioning\((coalesce\()?src_seq", "".join(plans))


def test_product_slice_skips_most_of_stored_cube(spark, warehouse):
    cube_df = warehouse.cube.replace(
        cube.sales_cube(make_synthetic_facts(spark, 0, 100_000)).coalesce(1)
    )
    slice_df = slice_warehouse(warehouse, product_id="PID_500")
    assert (
        collect_metric(slice_df, "numOutputRows", "Scan parquet") < cube_df.count() / 5
    )


def test_hierarchy_roots_require_no_intermediate_writes(spark, data_dir):
    with watching_writes(physical_plan) as writes:
        assert slices.hierarchy_roots(spark, data_dir).count() > 0
    assert writes == []


def test_duplicate_slice_requests_are_aggregated_once(spark, data_dir):
    star_schema = read_star_schema(spark, data_dir)
    generated_counts = []
    cell_counts = []
    for count in (1, 5):
        requests = [(request_id, "Y2023", None, None) for request_id in range(count)]
        slices_df = cube.compute_requested_slices(
            *star_schema, frame(spark, schemas.SLICE_REQUESTS, requests)
        )
        generated_counts.append(collect_metric(slices_df, "numOutputRows", "Generate"))
        cell_counts.append(collect_rows(slices_df).total())
    assert (
        generated_counts[0] == generated_counts[1]
        and 0 < 5 * cell_counts[0] == cell_counts[1]
    )


def test_large_cube_shuffles_each_fact_at_most_twice(spark, large):
    facts_df = make_synthetic_facts(spark, 0, 10_000)
    assert collect_metric(cube.sales_cube(facts_df), "shuffleRecordsWritten") < 21_000


def test_large_cube_matches_native_cube_with_skewed_and_null_keys(spark, large):
    facts_df = make_synthetic_facts(spark, 0, 20_000).selectExpr(
        "CASE order_id % 3 WHEN 0 THEN 'PID_1' WHEN 1 THEN product_id END AS product_id",
        "if(order_id % 4 = 0, 'S1', nullif(location_id, 'S2')) AS location_id",
        "if(order_id % 7 = 0, NULL, time_id) AS time_id",
        "total_sales",
    )
    for df in (facts_df, facts_df.filter("total_sales < 0")):
        expected_df = df.cube(*schemas.CUBE_KEY).sum("total_sales")
        assert collect_rows(cube.sales_cube(df)) == collect_rows(expected_df)


def test_unfiltered_slice_partitions_scale_with_fact_count(spark, large):
    with patch.object(cube, "FACTS_PER_TASK", 100, create=True):
        plan = physical_plan(cube.slice_cube(make_synthetic_facts(spark, 0, 3700)))
    assert re.search(r"hashpartitioning\(location_id#\d+, 37\)", plan)


def test_requested_slice_partitions_scale_with_fact_count(spark, data_dir, request):
    _, periods, locations = read_star_schema(spark, data_dir)
    request.getfixturevalue("large")
    facts_df = make_synthetic_facts(spark, 0, 1300)
    requests_df = frame(spark, schemas.SLICE_REQUESTS, [(1, None, None, None)])
    with patch.object(cube, "FACTS_PER_TASK", 100, create=True):
        with watching_writes(physical_plan) as plans:
            slices_df = scaling.materialize(
                cube.compute_requested_slices(facts_df, periods, locations, requests_df)
            )
    assert re.search(r"hashpartitioning\(.*, 13\)", "".join(plans))
    expected_df = facts_df.cube(*schemas.CUBE_KEY).sum("total_sales")
    assert collect_rows(slices_df.drop("request_id")) == collect_rows(expected_df)


def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(spark, large):
    rows = [(str(n), "Cable", "1", "600", "1/1/23", "1 A St") for n in range(2000)]
    duplicate_row = ("7", "Cable", "1", "600.00", "1/1/23", "1 A St")
    with watching_writes(
        lambda df: collect_metric(df, "shuffleRecordsWritten")
    ) as shuffle_counts:
        deduplicated_df = validate_and_deduplicate(
            landing(spark, [*rows, duplicate_row])
        )
    assert collect_rows(deduplicated_df, "copies") == {(1,): 1999, (2,): 1}
    assert shuffle_counts[-1] < 100


def test_fact_append_shuffles_full_rows_only_for_partitioned_write(
    spark, large, warehouse
):
    warehouse.facts.replace(make_synthetic_facts(spark, 0, 1000))
    batch_df = make_synthetic_facts(spark, 990, 3000).union(
        make_synthetic_facts(spark, 2990, 3000)
    )
    with watching_writes(
        lambda df: collect_metric(df, "shuffleRecordsWritten")
    ) as shuffle_counts:
        appended_df = store.append_new_facts(warehouse, batch_df)
    assert collect_rows(appended_df) == collect_rows(
        make_synthetic_facts(spark, 1000, 3000)
    )
    assert shuffle_counts[-1] < 2200


def test_location_dimension_preserves_zip_codes_without_street_join(spark, large):
    address_parts = [
        ("1 A St", "Ash", "TX", "1"),
        ("1 a st", "ash", "tx", "2"),
        ("2 B", "Ash", "TX", "2"),
    ]
    addresses_df = spark.createDataFrame(address_parts, list(schemas.ADDRESS_PARTS))
    with watching_writes(physical_plan) as plans:
        locations_df = scaling.materialize(location_dimension(addresses_df))
    assert not re.search(r"Join \[.*street_key", "".join(plans))
    assert sorted(
        collect_rows(
            locations_df.filter("location_level = 0"), "location_id", "location_name"
        )
    ) == [
        ("TX1C1S1", "1 A St, Ash, TX 1"),
        ("TX2C1S1", "1 A St, Ash, TX 2"),
        ("TX2C1S2", "2 B, Ash, TX 2"),
    ]


def test_product_merge_runs_concurrently_with_normalized_write(spark, warehouse):
    order = (1, " Cable ", 2, "5", "2023-01-01", "1 A St, Ash, TX 1")
    load.stage_orders(warehouse, frame(spark, schemas.ORDERS, [order]))
    merge_started = threading.Event()
    merge = store.merge_products
    write = warehouse.normalized.replace

    def signal_and_merge(*args, **kwargs):
        merge_started.set()
        return merge(*args, **kwargs)

    def wait_and_write(*args):
        assert merge_started.wait(timeout=20)
        return write(*args)

    with (
        patch.object(store, "merge_products", signal_and_merge),
        patch.object(warehouse.normalized, "replace", wait_and_write),
    ):
        load.store_dimensions(warehouse)
    assert collect_rows(warehouse.products.read(), "product_name", "price_each") == {
        ("Cable", 5): 1
    }
    assert warehouse.locations.read().count() == 4


def test_cube_does_not_expand_hot_locations_before_shuffle(spark, large):
    facts_df = make_synthetic_facts(spark, 0, 10_000).withColumns(
        {
            "location_id": F.expr("'S' || order_id % 2"),
            "product_id": F.expr("'PID_' || order_id"),
        }
    )
    assert collect_metric(cube.sales_cube(facts_df), "shuffleRecordsWritten") < 21_000
    expected_df = facts_df.cube(*schemas.CUBE_KEY).sum("total_sales")
    assert collect_rows(cube.sales_cube(facts_df)) == collect_rows(expected_df)


def test_detects_all_hot_keys(spark):
    df = spark.range(1_000_000).selectExpr("if(id < 900000, id % 150, id) AS street")
    hot_df = df.filter(scaling.has_hot_key(df, ["street"], partitions=200))
    assert collect_rows(hot_df.groupBy("street").count()) == {
        (street, 6000): 1 for street in range(150)
    }


def test_many_facts_in_small_files_are_repartitioned_before_cube_expansion(
    spark, warehouse
):
    facts_df = warehouse.batch_facts.replace(make_synthetic_facts(spark, 0, 400_000))
    assert scaling.is_small(facts_df)
    plan = physical_plan(cube.sales_cube(facts_df))
    assert re.search(r"hashpartitioning\(location_id#\d+, \d+\)", plan)


def test_existing_streets_are_not_rewritten(spark, large):
    ancestors = [
        ("TX", "TX", 3, None),
        ("TX1", "TX 1", 2, "TX"),
        ("TX1C1", "Ash, TX 1", 1, "TX1"),
    ]
    streets = [
        (f"TX1C1S{n}", f"{n} A St, Ash, TX 1", 0, "TX1C1") for n in range(1, 1001)
    ]
    incoming_df, existing_df = (
        frame(spark, schemas.LOCATIONS, ancestors + streets[:n]) for n in (1000, 999)
    )
    with watching_writes(lambda df: df.count()) as rows_written:
        new_df = get_new_locations(incoming_df, existing_df)
    assert collect_rows(new_df) == {
        ("TX1C1S1999", "1000 A St, Ash, TX 1", 0, "TX1C1"): 1
    }
    assert sum(rows_written[1:]) < 100
