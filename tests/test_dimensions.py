"""Test building and merging dimensions, and loading the facts that reference them."""

import re

import pytest

from starloom import schemas
from starloom.jobs import store
from starloom.operators.locations import (
    highest_id_numbers,
    location_dimension,
    get_new_locations,
)
from starloom.operators.normalize import normalize_orders
from starloom.operators.products import merge_product_versions, build_product_dimension
from starloom.plans import dimensions
from starloom.sources.warehouse import STAR_TABLES
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    to_multiset,
    connect,
    frame,
    collect_rows,
    run_reference_query,
    collect_as_text,
)


def orders(spark, *sales):
    """Build normalized single-unit orders from (product, price, day in May 2023[, address]) tuples."""

    def make_order(product, price, day, address="1 A St, Town, KV 04010"):
        return day, product, 1, price, f"2023-05-{day:02d}", address

    return normalize_orders(
        frame(spark, schemas.ORDERS, (make_order(*sale) for sale in sales))
    )


def make_location_members(spark, *addresses):
    return location_dimension(
        orders(spark, *(("Cable", "1", 1, address) for address in addresses))
    )


def test_late_arriving_version_is_inserted_mid_history(spark):
    stored = [
        ("PK_9998", "PID_0007", "Cable", "10.00", "2023-05-02", "N", "I"),
        ("PK_9999", "PID_0007", "Cable", "12.00", "2023-05-20", "Y", "U"),
    ]
    batch = orders(spark, ("cable", "10", 5), ("cable", "11", 9), ("Adapter", "5", 9))
    merged = merge_product_versions(frame(spark, schemas.PRODUCTS, stored), batch)
    assert collect_as_text(merged.drop("last_update_date")) == [
        ("PK_10000", "PID_0008", "Adapter", "5.00", "Y", "I"),
        ("PK_10001", "PID_0007", "Cable", "11.00", "N", "U"),
        ("PK_9998", "PID_0007", "Cable", "10.00", "N", "I"),
        ("PK_9999", "PID_0007", "Cable", "12.00", "Y", "U"),
    ]


def test_same_street_in_two_zips_creates_two_members_with_same_id_suffix(spark):
    members = make_location_members(
        spark, "9 Z St, b, tx 1", "9 z st, B, TX 2", "1 A St, B, TX 2", "no, zip"
    )
    assert collect_as_text(
        members.filter("location_level IN (0, 3)"), "location_id", "location_name"
    ) == [
        ("TX", "TX"),
        ("TX1C1S2", "9 Z St, B, TX 1"),
        ("TX2C1S1", "1 A St, B, TX 2"),
        ("TX2C1S2", "9 Z St, B, TX 2"),
    ]


def test_merge_into_empty_hierarchy_preserves_batch_ids(spark):
    members = make_location_members(
        spark, "9 Z St, B, SC 1", "9 Z St, B, SC 2", "1 A St, A, CS 2"
    )
    assert collect_rows(
        get_new_locations(members, frame(spark, schemas.LOCATIONS, []))
    ) == collect_rows(members)


def test_new_members_do_not_reuse_ids_referenced_by_orphans_or_facts(spark):
    stored = frame(
        spark, schemas.LOCATIONS, [("TX1C3S1", "5 Lost St, Gone, TX 1", 0, "TX1C3")]
    )
    facts = frame(
        spark, schemas.FACTS, [(1, "PID_0001", "TX1C4S8", "D202301020501", 1, "1")]
    )
    new_locations = get_new_locations(
        make_location_members(spark, "1 A St, A, TX 1"),
        stored,
        highest_id_numbers(facts),
    )
    assert collect_as_text(new_locations, "location_id") == [
        ("TX",),
        ("TX1",),
        ("TX1C5",),
        ("TX1C5S9",),
    ]


def test_ids_stay_unique_if_two_zips_match_one_stored_member(spark):
    stored = frame(spark, schemas.LOCATIONS, [("TX1", "TX 2", 2, "TX")])
    new_locations = get_new_locations(
        make_location_members(spark, "1 A St, A, TX 1", "1 A St, A, TX 2"), stored
    )
    assert list(collect_rows(new_locations, "location_id").values()) == [1] * 5


@pytest.mark.parametrize("source", ["data_dir", "awkward_dir"])
def test_location_merge_preserves_stored_rows_and_links_new_members_to_parents(
    spark, request, source
):
    dataset_dir = request.getfixturevalue(source)
    stored = connect(dataset_dir).sql("FROM stored_locations").fetchall()
    batch = run_reference_query(dataset_dir, "location_dimension")
    merged = dimensions.merge_locations(spark, dataset_dir).collect()
    new_locations = {
        (row.location_name, row.location_level): row for row in merged if row.is_new
    }

    assert to_multiset(row[:4] for row in merged if not row.is_new) == to_multiset(
        stored
    )
    assert len({row.location_id for row in merged}) == len(merged)
    resolved_ids = {None: None}
    for member_id, name, level, parent_id in sorted(
        batch, key=lambda member: -member[2]
    ):
        matched_ids = [
            s[0]
            for s in stored
            if (s[1].strip(" ").lower(), s[2]) == (name.lower(), level)
        ]
        matched_ids += [s[0] for s in stored if s[0] == member_id and level >= 2]
        if matched_ids:
            resolved_ids[member_id] = min(matched_ids)
            continue
        row = new_locations.pop((name, level))
        resolved_ids[member_id] = row.location_id
        assert row.parent_id == resolved_ids[parent_id]
        id_pattern = member_id if level >= 2 else rf"{row.parent_id}{'SC'[level]}\d+"
        assert re.fullmatch(id_pattern, row.location_id)
    assert not new_locations


def test_dimension_merges_and_fact_append_are_idempotent(spark, warehouse):
    tables = generate_edge_case_tables(seed=2)
    star_tables = {name: warehouse.tables()[name] for name in STAR_TABLES}
    warehouse.restore(
        **{
            name: frame(spark, table.schema, tables[f"stored_{name}"])
            for name, table in star_tables.items()
        }
    )
    batch = normalize_orders(frame(spark, schemas.ORDERS, tables["staged_orders"]))

    snapshots = [[collect_rows(table.read()) for table in star_tables.values()]]
    for _ in range(2):
        for merge in (store.merge_products, store.merge_locations, store.merge_periods):
            merge(warehouse, batch)
        store.append_new_facts(
            warehouse, frame(spark, schemas.FACTS, tables["pending_facts"])
        )
        snapshots.append([collect_rows(table.read()) for table in star_tables.values()])

    before, after_first_run, after_second_run = snapshots
    assert all(old.total() < new.total() for old, new in zip(before, after_first_run))
    assert after_first_run == after_second_run
