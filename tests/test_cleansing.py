"""Test the routing and cleansing rules for order lines. The malformed lines are synthetic test data."""

from starloom.jobs.load import stage_landing, stage_routed_rows
from starloom.operators.cleansing import (
    cleanse_orders,
    validate_and_deduplicate,
    get_rejected_lines,
)
from starloom.operators.validation import route_rows
from tests.helpers import landing, collect_rows, collect_as_text


def make_order_line(
    order_id, product="Cable", quantity="1", price="10.00", date="04/19/19 08:46"
):
    return order_id, product, quantity, price, date, "1 A St, Town, KV 04010"


def test_each_row_has_exactly_one_route(spark):
    expected = {
        make_order_line("1"): ("cleaned", None),
        make_order_line("007"): ("cleaned", None),
        make_order_line("7", product=""): ("cleaned", None),
        make_order_line("2", price="10"): ("for_cleaning", None),
        make_order_line("3", quantity="0"): ("for_cleaning", None),
        make_order_line("4"): ("for_cleaning", None),
        make_order_line("4", price=None): ("invalid", "incomplete"),
        make_order_line("Order ID", price=None): ("invalid", "incomplete"),
        make_order_line("5", product="Product Name"): ("invalid", "header"),
        make_order_line(" Order ID"): ("invalid", "bad_cast"),
        make_order_line("6", date="02/30/19 10:00"): ("invalid", "bad_cast"),
    }
    routed = collect_as_text(
        route_rows(landing(spark, expected)), "src_seq", "route", "reason"
    )
    assert [row[1:] for row in routed] == list(expected.values())


def test_reports_duplicates_once_but_identical_invalid_rows_individually(spark):
    lines = [make_order_line("1", price=price) for price in ("600", "600.0", "0600.00")]
    lines += [make_order_line("x", price="5")] * 2
    rejected = get_rejected_lines(validate_and_deduplicate(landing(spark, lines)))
    assert collect_as_text(rejected, "src_seq", "price_each", "reason", "copies") == [
        (1, "600.00", "duplicate", 3),
        (4, "5", "bad_cast", 1),
        (5, "5", "bad_cast", 1),
    ]


def test_duplicates_and_one_distinct_line_keep_shared_order_id(spark):
    cleaned = cleanse_orders(
        landing(
            spark,
            [make_order_line("9"), make_order_line("9"), make_order_line("9", "Phone")],
        )
    )
    assert collect_as_text(cleaned, "src_seq", "order_id", "rekeyed") == [
        (1, 9, False),
        (3, 9, False),
    ]


def test_new_ids_follow_max_retained_id_in_arrival_order(spark, any_size):
    lines = [
        make_order_line("90", "Z"),
        make_order_line("5"),
        make_order_line("3", "Cable "),
        make_order_line("90", "A"),
        make_order_line("3"),
    ]
    cleaned = cleanse_orders(landing(spark, lines))
    assert collect_as_text(
        cleaned, "src_seq", "order_id", "source_order_id", "product"
    ) == [
        (1, 6, 90, "Z"),
        (2, 5, 5, "Cable"),
        (3, 7, 3, "Cable"),
        (4, 8, 90, "A"),
        (5, 9, 3, "Cable"),
    ]


def test_new_ids_start_at_one_when_no_id_is_retained(spark):
    cleaned = cleanse_orders(
        landing(spark, [make_order_line("9", "B"), make_order_line("9", "A")])
    )
    assert collect_as_text(cleaned, "order_id", "product") == [(1, "B"), (2, "A")]


def test_cleansing_is_independent_of_physical_row_order(spark):
    raw_orders = landing(
        spark, [make_order_line(str(i % 9), f"P{i % 12}") for i in range(50)]
    )
    assert collect_rows(cleanse_orders(raw_orders)) == collect_rows(
        cleanse_orders(raw_orders.repartition(7, "product"))
    )


def test_routes_are_staged_separately_until_batch_is_cleansed(spark, warehouse):
    raw_orders = landing(
        spark,
        [make_order_line("1"), make_order_line("2", price="10"), make_order_line("x")],
    )
    stage_routed_rows(warehouse, raw_orders)
    assert collect_as_text(warehouse.invalid.read()) == [
        (3, *make_order_line("x"), "bad_cast", 1, *[None] * 5)
    ]
    assert collect_as_text(warehouse.for_cleaning.read()) == [
        (2, *make_order_line("2", price="10"))
    ]
    assert collect_as_text(warehouse.already_clean.read(), "order_date") == [
        ("2019-04-19 08:46:00",)
    ]

    assert collect_as_text(stage_landing(warehouse, raw_orders), "order_id") == [
        (1,),
        (2,),
    ]
    assert not warehouse.for_cleaning.has_rows()
